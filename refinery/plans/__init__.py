"""Batch jobs over the business, check-in, review, tip and user datasets.

Each module defines DataFrame transformations, followed by job entry points that take a
SparkSession and the input data directory. A companion ``*_sql`` module provides independent
DuckDB SQL reference queries for the tests to compare against.
"""
