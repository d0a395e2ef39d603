"""Data profiling for the sales source tables, for initial inspection after a load."""
