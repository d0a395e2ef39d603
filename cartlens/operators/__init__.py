"""Generic DataFrame operators, independent of the marketplace domain.

All operators assume the data may be skewed, with one key holding a large share of the rows. Each
documents how it avoids processing a hot key in a single task.
"""
