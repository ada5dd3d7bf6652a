"""Incremental ingest of landing files and console requests with Structured Streaming."""
