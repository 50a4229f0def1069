"""Preparing text corpora for language-model training: filters, near-duplicate
search, tokenizing, packing, sharding and web archives, as Spark jobs."""
