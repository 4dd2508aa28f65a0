"""Structured Streaming jobs over the question export."""
