"""Scans and sinks: Parquet table folders, CSV exports, JDBC and the event topic."""
