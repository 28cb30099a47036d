"""Runnable jobs: each takes a Spark session and a folder of input tables and returns
the result DataFrame. Jobs that store tables write under ``spark.checkpoint.dir``."""
