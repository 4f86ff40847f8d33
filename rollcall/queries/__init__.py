"""Predefined queries over a directory of Parquet tables. Each is a function of ``(spark, data_dir)``.

The queries target May 2026 and treat the directory as read-only. Queries that write data create their own warehouse
under ``spark.checkpoint.dir`` and return the results read back from it. For other months or persistent tables, call
the plans and jobs directly or use the CLI.

The ``*_sql`` modules provide equivalent DuckDB SQL to validate the results independently.
"""
