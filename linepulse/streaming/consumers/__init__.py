"""Streaming consumers that append raw or flattened topic records to tables."""
