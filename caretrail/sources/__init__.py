"""Table schemas and utilities for reading, staging and storing tables."""
