"""Exports for the public site, external machine learning tools and report search."""
