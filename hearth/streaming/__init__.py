"""Structured Streaming jobs over the staging and log tables."""
