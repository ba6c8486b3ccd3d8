"""PySpark recipes for common queries on the shop dataset, each paired with its SQL equivalent.

They also serve as a guide for migrating SQL from a transactional database to Spark. Where Spark's
default behavior differs (null ordering, ``lpad``, ``sequence``, decimal division, windows over hot
keys), the recipe shows a scalable implementation that preserves the SQL semantics.
"""
