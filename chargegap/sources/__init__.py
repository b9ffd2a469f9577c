"""I/O for tables, feed pages, incoming CSV files and scratch space."""
