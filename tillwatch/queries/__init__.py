"""Predefined queries over a data directory (see :class:`tillwatch.sources.dataset.Dataset`).

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write
output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.

If a query can be expressed in plain SQL, the reference statement follows the function as a constant ending in
``_SQL``. It is written for DuckDB, for clarity rather than speed, and the tests compare the two results.
"""
