"""Structured Streaming jobs: publishers, consumers, live tables and monitors."""
