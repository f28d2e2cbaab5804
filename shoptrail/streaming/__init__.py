"""Structured Streaming jobs that incrementally update tables from the collector's event feed."""
