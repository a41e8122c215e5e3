"""Batch jobs. Each takes a SparkSession and its inputs, and returns a DataFrame.

Jobs that persist data take an `output` path. If it is omitted, they write to the session's scratch
directory, which is deleted when the application exits.

A companion `<module>_sql` module defines the expected results in plain SQL (DuckDB dialect). The
tests validate the jobs against these reference queries.
"""
