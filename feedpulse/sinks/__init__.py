"""Parquet sinks with idempotent writes that are safe across retries and restarts."""
