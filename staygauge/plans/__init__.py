"""Named queries over a directory of Parquet tables; each takes ``(spark, data_dir)`` and returns a DataFrame.

A query module's companion ``*_sql`` module defines equivalent DuckDB SQL, which the tests use as a reference.
"""
