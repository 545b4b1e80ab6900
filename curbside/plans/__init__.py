"""Batch views and reports.

Each report is a DataFrame transformation, so it runs on both warehouse tables and exports. It is
accompanied by a ``(spark, data_dir)`` entry point that reads its inputs from an export directory,
and a ``*_SQL`` constant with the equivalent DuckDB query for the tests.
"""
