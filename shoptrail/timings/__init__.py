"""Compare report timings across environments (local, hosted) and APIs (DataFrame, SQL)."""
