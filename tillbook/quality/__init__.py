"""Audits, integrity checks and table statistics. Violations are returned as rows, not raised."""
