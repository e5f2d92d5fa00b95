"""Pipelines, one module per family.

Each module holds pure functions from DataFrames to DataFrames, job functions
``run_<name>(spark, base_dir, ...)`` that read a folder of tables, and, where a
result can be stated in plain SQL, a DuckDB reference query used by the tests.
"""
