"""Scans and sinks: typed Parquet tables, CSV, dated snapshots, landed pages."""
