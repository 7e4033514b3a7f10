"""Structured Streaming jobs over arriving category submissions."""
