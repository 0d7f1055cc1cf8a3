"""Predefined queries over a folder of tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame, where ``data_dir``
holds the Parquet tables described in :mod:`spokeline.sources.tables`. Queries that write output use
a new folder in the shared scratch space. The ``*_sql`` modules contain equivalent DuckDB queries,
which the tests use as independent reference implementations.
"""
