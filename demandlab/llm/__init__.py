"""Preparation of text corpora for training: deduplication, filtering, mixing, sharding and encoding."""
