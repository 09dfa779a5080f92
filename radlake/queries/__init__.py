"""Predefined reports and jobs over a directory of imaging tables.

Each query takes ``(spark, data_dir)`` and calls the library's operators with
fixed arguments. Queries that write tables use a new schema in the scratch
directory. A ``.sql`` file of the same name, if present, provides an independent
DuckDB implementation of the query.
"""
