"""Runnable jobs. Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A job module's companion ``<module>_sql`` module holds the equivalent DuckDB SQL queries.
"""
