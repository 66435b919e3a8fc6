"""Structured Streaming jobs over arriving return lines."""
