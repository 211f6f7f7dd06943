"""Spark jobs that publish, consume and analyse live public-transport and weather feeds."""

__version__ = "0.1.0"
