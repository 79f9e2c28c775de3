"""Structured Streaming versions of the load and the monthly sales table."""
