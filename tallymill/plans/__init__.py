"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that run a job give it fresh paths in the shared scratch directory. Each module has a companion
``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
