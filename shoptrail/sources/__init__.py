"""Readers for Parquet tables, raw exports and labelled CSV sources."""
