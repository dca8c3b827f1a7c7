"""Structured Streaming jobs: hourly counts, de-duplication, fact appends and landing ingest."""
