"""Predefined queries over a directory of city tables. Each is a function of ``(spark, data_dir)``.

A query that runs a job does so in a fresh scratch directory and returns the job's output. The ``.sql`` files alongside
the queries are equivalent DuckDB implementations; the tests compare the results of the two.
"""
