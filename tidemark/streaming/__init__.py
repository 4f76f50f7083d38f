"""Structured Streaming ingestion of the feeds into bronze."""
