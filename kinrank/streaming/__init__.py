"""Structured Streaming jobs for incremental table updates and request scoring."""
