"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is treated as read-only. Queries that run a job also take ``output_dir``, which defaults to a
temporary workspace in the shared checkpoint directory. Queries that modify the catalog work on a copy there.

Each ``<name>_sql`` module is a plain DuckDB SQL reference implementation of ``<name>``, used by the tests.
"""
