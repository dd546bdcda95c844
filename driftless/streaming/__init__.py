"""Structured Streaming jobs: upsert stream, change feed and continuous index sync."""
