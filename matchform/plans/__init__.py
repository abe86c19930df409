"""Predefined queries. Each takes a Spark session and a landing directory of input tables, and returns a DataFrame.

A query that wraps a job runs it in a temporary workspace and returns its output. To persist the outputs,
call the job with your own workspace or use the CLI.
"""
