"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
directory under ``spark.checkpoint.dir`` and never modify ``data_dir``. The ``*_sql`` modules
contain equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
