"""Spark reports, integrity checks, maintenance jobs and streaming jobs for an online shop."""

from tillbook.session import build_session
from tillbook.sources.dataset import Dataset

__all__ = ["Dataset", "build_session"]
