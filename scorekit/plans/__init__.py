"""Named queries over a directory of tables, each mapping ``(spark, data_dir)`` to a DataFrame.

Queries that write output use a new path under ``spark.checkpoint.dir``. Where a query can be
expressed in SQL, the sibling ``_sql`` module provides a DuckDB reference implementation, and the
tests compare the two.
"""
