"""Structured Streaming jobs that keep report tables current as feeds arrive."""
