"""Batch jobs. Each takes a SparkSession and a source directory, and returns its result.

Jobs that write tables also take `output`. If it is omitted, they write to a new directory under
`spark.checkpoint.dir` that exists for the lifetime of the application.
"""
