"""The jobs: each takes ``(spark, data_dir)`` and returns a DataFrame, with DuckDB reference SQL
beside it where the result can be stated in SQL."""
