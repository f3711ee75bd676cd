"""Structured Streaming forms of the refresh and the running totals."""
