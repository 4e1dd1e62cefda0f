"""Predefined queries over a directory of input tables; each takes ``(spark, data_dir)``.

Queries that wrap a job run it against a temporary output location and return the written data.
"""
