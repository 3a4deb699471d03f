"""Structured Streaming jobs: scoring, deduplication, windowed counts, ingest."""
