"""Data quality checks for source data and logs."""
