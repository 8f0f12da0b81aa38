"""Parquet tables that track committed writes to support idempotent appends."""
