"""Flattened, cleaned and versioned tables rebuilt from stored records."""
