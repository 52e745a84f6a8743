"""Structured Streaming jobs over landing folders of raw claim and revert rows."""
