"""Readers for raw files and bronze tables, and Parquet table storage."""
