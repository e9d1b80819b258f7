"""Streaming jobs that incrementally update tables as Parquet files arrive.

Rows can arrive months late and must not be dropped, so watermarks cannot be used to evict state.
Spark's state store holds per-hour or per-customer aggregates. State that grows with the row count
is kept in month-partitioned tables: each micro-batch appends to them and shuffles only the existing
rows that match its keys.

Each job processes the available files and returns its output table. Rerun it with the same
`output_dir` to resume, or set `StreamOptions.interval` to keep it running.
"""
