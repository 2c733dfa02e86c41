"""Structured Streaming jobs over the arriving feed files."""
