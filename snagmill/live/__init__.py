"""Ingestion of form posts into the operational store, and maintenance of that store."""
