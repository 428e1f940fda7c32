"""Predefined queries over a data directory. Each function takes ``(spark, sf_dir)`` and returns a DataFrame.

``sf_dir`` contains the tables defined in ``kinrank.sources.tables`` as ``NAME.parquet``. Queries write intermediate
output to a new folder in the shared scratch space. The ``*_sql`` modules provide reference implementations in plain
DuckDB SQL that are not designed to scale; the tests compare the Spark results against them.
"""
