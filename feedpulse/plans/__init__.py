"""Job entry points. Each job takes a SparkSession and the directory containing the input tables.

A job returns its main result as a DataFrame. Jobs that write tables also take ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds
DuckDB reference queries for the corresponding job module, and the tests check that they match.
"""
