"""Structured Streaming jobs over submitted articles."""
