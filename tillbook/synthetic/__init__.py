"""Deterministic test data at any scale. A seed yields the same rows regardless of partitioning."""
