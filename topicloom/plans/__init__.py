"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write output use a temporary directory under ``spark.checkpoint.dir``; the functions in
:mod:`topicloom.jobs` and :mod:`topicloom.streaming` take persistent output locations instead.

Each ``*_SQL`` constant defines a query's expected result in plain DuckDB SQL. The tests compare the two.
"""
