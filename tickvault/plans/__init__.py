"""Predefined queries that run operators and jobs on a dataset with the platform's default settings.

Every query takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per input, and
returns a DataFrame. Queries that run a job write under the session's shared directory and read the output
tables back, so the input dataset is never modified.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
