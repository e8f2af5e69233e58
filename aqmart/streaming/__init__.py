"""Incremental jobs on Structured Streaming over landed provider responses."""
