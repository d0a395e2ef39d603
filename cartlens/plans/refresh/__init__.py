"""End-to-end batch pipeline, from CSV files to the sales and satisfaction tables."""
