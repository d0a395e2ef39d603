"""The review and delivery mart: staging views, dimensions, facts and data quality checks."""
