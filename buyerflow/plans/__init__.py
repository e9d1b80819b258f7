"""Batch jobs. Each takes `(spark, data_dir)`, applies operators to that directory's tables and
returns a DataFrame. The `sql` directory contains equivalent queries in plain SQL.
"""
