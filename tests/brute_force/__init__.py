"""Brute-force reference implementations of the jobs in plain Python, processing one file and one row at a time.

They use the standard library's parsers and share no logic with the Spark jobs. Each takes a mapping of
input table names to lists of dicts and returns a list of dicts.
"""
