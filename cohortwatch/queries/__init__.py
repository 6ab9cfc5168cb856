"""Predefined queries that take a SparkSession and a data folder and return a DataFrame.

Queries that write output use a scratch folder scoped to the application's lifetime. To persist the output,
call the job in ``plans`` or ``streaming`` with a path. The ``*_sql`` modules contain DuckDB SQL reference
implementations, which the tests compare against these queries.
"""
