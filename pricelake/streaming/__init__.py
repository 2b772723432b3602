"""Incremental loading of landed feed files with Structured Streaming."""
