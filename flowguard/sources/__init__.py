"""Readers for CSV flow logs, archived log lines and the Parquet tables in a data directory."""
