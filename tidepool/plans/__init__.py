"""Batch jobs. Each public job is a function (spark, folder) -> DataFrame over the tables in
`folder`; helpers take and return DataFrames so the same logic serves streams and tests.

Reference SQL (DuckDB dialect, over the same tables as views) sits beside each job as a
`*_SQL` constant; it states the job's result independently and the tests compare the two.
"""
