"""Runnable jobs. Each takes a SparkSession and the input directory, and returns a DataFrame.

Jobs that write tables also take ``out_dir``. If it is omitted, they write to scratch storage that lasts
for the lifetime of the application. The ``*_sql`` modules hold equivalent DuckDB queries, used to
verify the corresponding jobs independently.
"""
