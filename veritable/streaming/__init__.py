"""Structured Streaming jobs: running daily aggregates and continuous upload registration."""
