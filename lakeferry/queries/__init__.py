"""Predefined jobs that run on a lake folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that persist data write to ``output``, or by default to a new folder under ``spark.checkpoint.dir``.
Jobs that can be expressed in SQL are followed by a constant with the equivalent DuckDB query. These reference
queries favor readability over performance, and the tests validate each job against its query.
"""
