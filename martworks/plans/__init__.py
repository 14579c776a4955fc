"""Batch jobs. Each takes a SparkSession and the raw sources, and returns a DataFrame.

Jobs that persist data also take `warehouse_dir`. Pass the same directory on every run to reuse a
warehouse. If it is omitted, the job runs in a new scratch warehouse under `spark.checkpoint.dir`.
"""
