"""Batch jobs, grouped by functional area.

Each module defines composable functions that take DataFrames and paths, for use in your own pipelines,
followed by the named jobs that run the same code on a directory of tables.
"""
