"""Readers: Parquet report tables and headered CSV exports."""
