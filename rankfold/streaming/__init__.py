"""Structured Streaming jobs: incremental ingest and running statistics."""
