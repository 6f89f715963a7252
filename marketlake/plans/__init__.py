"""Predefined queries over a directory of input tables stored as ``<name>.parquet``.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write use a new
directory under ``spark.checkpoint.dir`` and read their results back from it; the input is never modified.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB SQL, used as a reference in tests.
"""
