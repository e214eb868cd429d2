"""Batch jobs and reports, organised by domain.

Each module defines DataFrame transformations followed by named queries: functions that take
``(spark, data_dir)`` and apply those transformations to the tables in a data directory. Where present,
the ``.sql`` file of the same name is an independent DuckDB query for the expected result.
"""
