"""Preparing text corpora for model training: sharding, mixing, deduplication, tokens, archives."""
