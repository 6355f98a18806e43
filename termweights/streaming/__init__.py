"""Structured Streaming jobs over arriving PDF records."""
