"""Read-only reports.

Each report takes DataFrames and returns a DataFrame. Its ``run_`` wrapper takes a SparkSession and
a dataset directory instead.
"""
