"""Typed table readers and stored-HTML extraction."""
