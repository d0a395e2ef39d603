"""Ingestion of landed CSV files into raw tables."""
