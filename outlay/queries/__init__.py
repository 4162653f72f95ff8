"""Predefined queries: each takes a session and a folder of input tables and returns a DataFrame.

They run operators and jobs on the tables in :class:`outlay.sources.tables.Tables` with the
default scope. Queries that write output use a new folder under ``spark.checkpoint.dir``.
Queries that can be expressed in SQL have an equivalent of the same name in ``sql/``, used in tests.
"""
