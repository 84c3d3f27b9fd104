"""Structured Streaming jobs: continuous landing, upserts of current rows, and monitors."""
