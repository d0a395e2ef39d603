"""Machine learning models trained on the marketplace tables.

A model with a `cutoff` trains only on data before that date and scores data on or after it, so its
output doubles as a backtest.
"""

from datetime import date

DEFAULT_CUTOFF = date(2018, 6, 1)
