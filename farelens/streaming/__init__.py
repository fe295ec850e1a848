"""Structured Streaming versions of the capture ingestion jobs."""
