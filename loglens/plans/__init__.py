"""Whole jobs over a log folder: reports, the dashboard snapshot, upload ingest."""
