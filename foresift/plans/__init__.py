"""Spark jobs. Each takes a session and a data directory, composes operators, and returns a DataFrame.

Jobs that write tables use their ``output`` argument, defaulting to a new directory under
``spark.checkpoint.dir``. The accompanying ``sql`` modules define equivalent queries in plain DuckDB SQL.
"""
