"""Batch jobs and reports, with one package per subject area.

In each package the modules transform DataFrames, `queries` binds them to a data folder and
settings, and `sql` defines the equivalent DuckDB queries (see `duebook.crosscheck`).
"""
