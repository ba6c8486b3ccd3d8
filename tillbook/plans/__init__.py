"""Multi-step jobs that modify or publish tables.

Each job reads the dataset in ``data_dir`` and publishes one new version to ``output_dir``, which may
be the same directory. Without an ``output_dir`` it does a dry run, publishing to a new directory
under ``spark.checkpoint.dir``. It returns a report of what it did.

A job whose changes can fail validation returns its report either way, unless it is called with
``strict=True``, in which case a failure raises ``ConstraintViolation``.
"""
