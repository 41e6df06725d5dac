"""Built-in queries: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` points to a dataset as described in :mod:`scorebook.sources.dataset`. A query that
writes tables also takes ``root``, the lake to write to, and returns the written data; ``root``
defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL. The tests compare the query
results against those reference statements.
"""
