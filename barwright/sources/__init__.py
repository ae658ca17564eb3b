"""Readers and writers for Parquet tables, the bar store, landing files, CSV exports and relational databases."""
