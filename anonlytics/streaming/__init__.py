"""Structured Streaming jobs over landed person records."""
