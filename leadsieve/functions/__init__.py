"""Column expressions built from native Spark functions. All of them also work on streaming DataFrames."""
