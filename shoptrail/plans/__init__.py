"""The five standard reports: DataFrame and SQL implementations, publishing and reconciliation."""
