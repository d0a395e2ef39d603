"""Marketplace batch tables and reports, with one package per subject area.

Within each package, `jobs` reads and writes persisted tables, `queries` computes each result from a
source location, `sql/` holds independent reference queries for the tests, and the remaining modules
contain DataFrame transformations.
"""
