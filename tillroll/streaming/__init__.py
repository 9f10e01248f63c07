"""Structured Streaming queries that incrementally update tables as invoice lines and uploads arrive."""
