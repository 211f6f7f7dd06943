"""Streaming metrics and warnings that stay exact regardless of how late records arrive."""
