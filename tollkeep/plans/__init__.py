"""Batch jobs, grouped by subject area.

In each subpackage the job modules take their inputs, dates and destinations as arguments. ``queries`` binds
them to a data directory, and ``sql`` provides equivalent DuckDB reference queries for the tests.
"""
