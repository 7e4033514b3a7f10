"""Preparation of text corpora for language models: filtering, deduplication, mixing, packing, search."""
