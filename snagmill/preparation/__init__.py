"""Validation, cleaning and integration of the raw sources into the analysis table."""
