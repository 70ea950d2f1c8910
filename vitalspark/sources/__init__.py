"""Readers for Parquet tables, snapshot folders, daily CSV files and the paginated service."""
