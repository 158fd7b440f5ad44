"""Incremental ingest and lookups as Structured Streaming queries."""
