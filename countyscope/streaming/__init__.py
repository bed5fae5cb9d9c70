"""Incremental jobs with Structured Streaming and keyed merges."""
