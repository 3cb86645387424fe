"""Predefined queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input directory is never modified. Queries that build layers or store results use a new scratch directory under
``spark.checkpoint.dir``; to keep the output, call the underlying job with your own lake or store.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used as the reference in tests.
"""
