"""Analyses of the station graph built from observed trips."""
