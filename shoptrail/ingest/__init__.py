"""Jobs that validate raw CSV exports and load them into Parquet event tables."""
