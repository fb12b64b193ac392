"""Structured Streaming jobs that update tables as files and batches arrive.

Each job takes streaming DataFrames, processes all available data, and returns the stored result. Given
a trigger `interval` such as '5 minutes', it keeps running instead.
"""
