"""Predefined reports and jobs over a folder of the travel seller's Parquet tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. Queries that persist output write to
a new folder under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with
equivalent DuckDB SQL for the queries that SQL can express; the tests compare their results.
"""
