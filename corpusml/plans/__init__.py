"""Batch jobs, with one module per dataset.

Every job takes ``(spark, source)`` and returns a DataFrame. ``source`` is a directory of Parquet
tables or a :class:`corpusml.sources.tables.Inputs`. Jobs that write data also take an
``output`` directory, which defaults to a new one in the session's shared storage. Keyword-only
parameters are job settings, exposed as command-line options.

Each ``*_sql`` module provides DuckDB reference queries for testing the corresponding module's
exactly reproducible jobs.
"""
