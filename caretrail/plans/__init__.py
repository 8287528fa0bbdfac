"""Reusable logical plans shared by multiple jobs."""
