"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables create them in a new directory under `spark.checkpoint.dir`.
"""
