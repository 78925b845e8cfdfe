"""Batch jobs. Each takes a SparkSession and an input folder; the `*_sql` modules hold their DuckDB equivalents."""
