"""General-purpose DataFrame operators that remain parallel under heavy key skew."""
