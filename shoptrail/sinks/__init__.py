"""Writers for CSV reports and Parquet tables."""
