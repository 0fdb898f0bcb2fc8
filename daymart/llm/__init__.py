"""Preparing text corpora for language models: filtering, deduplication, mixing, encoding, scoring."""
