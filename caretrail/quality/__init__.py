"""Data quality checks on the raw tables. They report issues without modifying the data."""
