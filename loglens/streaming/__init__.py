"""Structured Streaming versions of the jobs, for logs that keep arriving."""
