"""Batch jobs, with one package per domain.

Job modules take DataFrames and output locations. Each package's ``queries`` module exposes them as
``(spark, data_dir)`` functions that read from a directory of input tables. Jobs that write output use a
new directory under ``spark.checkpoint.dir``. The ``sql`` directories contain equivalent DuckDB queries,
which the tests use as reference implementations.
"""
