"""End-to-end jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write results also take ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. Modules ending in ``_sql`` contain the equivalent DuckDB SQL queries,
which the tests use as reference implementations.
"""
