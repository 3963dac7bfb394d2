"""Structured Streaming ingest over the landing folder."""
