"""Structured Streaming jobs that update tables incrementally as files arrive.

A job monitors tables in ``data_dir`` and publishes one version of ``output_dir`` per micro-batch.
By default it processes all available input, stops and returns its result. Rerunning it with the
same ``output_dir`` resumes from the checkpoint. Job state is kept in Spark's state store. No job
uses a watermark, so late rows are never dropped.
"""
