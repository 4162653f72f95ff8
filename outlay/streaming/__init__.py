"""Structured Streaming jobs that incrementally update tables from archives and filing lines."""
