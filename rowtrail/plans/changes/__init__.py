"""Jobs that load tables and apply changes to them."""
