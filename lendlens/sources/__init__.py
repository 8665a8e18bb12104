"""Readers and writers for Parquet tables, raw text and CSV, with atomic output publishing."""
