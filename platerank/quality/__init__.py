"""Data quality checks for the raw tables, the staging models and the score table."""
