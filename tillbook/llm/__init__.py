"""Operators that prepare text for training language models.

They select the columns they need by name (``doc_id``, ``text`` and so on) and ignore all others, so
extra columns never collide with intermediate or output columns. Nothing else in the library
imports this package.
"""
