"""Schema comparison and migration planning."""
