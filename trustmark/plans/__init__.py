"""End-to-end jobs. Each query-style job takes ``(spark, base_dir)``, reads the
tables stored as ``<base_dir>/<table>.parquet`` and returns a DataFrame."""
