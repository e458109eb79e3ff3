"""Predefined queries over a directory of the standard tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a
job write its files, checkpoints and tables to a new scratch directory and return the job's
output. Queries that can be expressed in SQL have a DuckDB reference statement alongside them,
and the tests compare the two results.
"""
