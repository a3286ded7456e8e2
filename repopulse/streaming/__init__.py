"""Structured Streaming jobs over arriving feed lines and search responses."""
