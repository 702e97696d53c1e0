"""Predefined queries and jobs, each a function of (spark, input_dir, ...) that returns a DataFrame.

Functions in `queries` modules are read-only. Functions in `jobs` modules also take an `output_dir`, commit their
tables there and return a report. An adjacent .sql file holds the equivalent DuckDB query, as a cross-check.
"""
