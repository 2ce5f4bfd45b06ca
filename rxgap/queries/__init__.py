"""Predefined queries that take ``(spark, data_dir)`` and run against a directory of input tables.

Each is a thin wrapper that reads the tables and calls the library; keyword arguments override the defaults.
Queries that write output accept an ``output_dir`` for their warehouse, defaulting to a new directory under
``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with an independent reference implementation in DuckDB SQL. The tests
compare their results.
"""
