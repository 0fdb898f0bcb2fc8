"""Structured Streaming jobs: order file ingest and incremental distinct counts."""
