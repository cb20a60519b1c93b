"""Structured Streaming jobs over arriving monthly files and API responses."""
