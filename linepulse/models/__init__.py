"""Predictive and explanatory models trained on the feeds."""
