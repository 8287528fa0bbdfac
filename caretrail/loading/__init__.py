"""Batch jobs that load, validate and merge data into stored tables."""
