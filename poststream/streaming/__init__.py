"""Structured Streaming jobs: collectors, relays, scorers and upserts."""
