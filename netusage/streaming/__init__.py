"""Structured Streaming jobs: incremental daily ingest and the live report."""
