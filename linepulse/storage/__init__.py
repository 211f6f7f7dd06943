"""Storage for output tables and intermediate results."""
