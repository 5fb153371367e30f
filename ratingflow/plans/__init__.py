"""End-to-end jobs.

Functions whose first arguments are ``(spark, folder)`` read the Parquet tables in ``folder`` and
return a DataFrame. Those that also write tables, models or files take an ``output`` path, which
defaults to a new location in the shared scratch directory that lasts for the lifetime of the
application. The jobs in ``raw_files`` read folders of CSV and JSON files instead.

Each module's companion ``*_sql.py`` holds DuckDB reference queries for its jobs with exact results.
The tests compare job output against these queries.
"""
