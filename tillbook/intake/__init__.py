"""Ingestion of raw JSON rows: parsing, validation and appending to target tables."""
