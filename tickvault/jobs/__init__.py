"""Batch jobs that take input DataFrames and output paths, write tables and report the results."""
