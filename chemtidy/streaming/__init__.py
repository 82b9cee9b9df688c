"""Incremental versions of the activity jobs (Structured Streaming)."""
