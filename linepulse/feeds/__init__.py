"""Parsing and cleaning of each topic's records.

Each module offers two views of its topic. `flatten` returns every record as sent, including
duplicates and invalid values. The other functions return the cleaned entities used in analyses,
such as positions or stop calls; these are deduplicated, and empty strings, NaN and implausible
timestamps are replaced with null.
"""
