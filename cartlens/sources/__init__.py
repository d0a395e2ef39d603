"""I/O for tables, CSV files, partitions and scratch space."""
