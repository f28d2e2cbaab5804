"""Table maintenance jobs and data quality reports."""
