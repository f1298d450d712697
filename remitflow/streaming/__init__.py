"""Incremental loads with Structured Streaming over a landing folder of file listings."""
