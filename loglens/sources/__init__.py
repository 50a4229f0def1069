"""Readers: Parquet log tables and raw uploaded CSV lines."""
