"""Data sources and sinks: Parquet tables, a SQL warehouse, text exports and CSV."""
