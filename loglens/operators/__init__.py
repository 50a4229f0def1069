"""DataFrame -> DataFrame analytics over canonical log tables."""
