"""Batch jobs, each a DataFrame transformation with a query that applies it to the stored tables."""
