"""Structured Streaming versions of the ingest jobs and of live marts."""
