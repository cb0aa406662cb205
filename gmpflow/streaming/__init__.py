"""Structured Streaming jobs: record ingest, daily GMP statistics and the streaming refresh."""
