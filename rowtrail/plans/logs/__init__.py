"""Jobs that write, read and maintain change logs."""
