"""Ready-to-run jobs.  Each takes ``(spark, tables_dir)`` where ``tables_dir``
holds one Parquet table per name, and returns a DataFrame."""
