"""Incremental table updates from the order change feed, avoiding full reloads."""
