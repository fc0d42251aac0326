"""Predefined queries over a directory of the standard tables.

Each query is a function of ``(spark, data_dir)``, where ``data_dir`` contains one
``<table>.parquet`` per table in ``playtide.schemas.TABLE_SCHEMAS``. Queries that run a full
job write its output to a scratch directory under ``spark.checkpoint.dir``.

The ``*_SQL`` constant next to a query is an independent reference implementation in DuckDB
SQL. The tests compare the two results.
"""
