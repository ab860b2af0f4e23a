"""Structured Streaming flows over arriving bank lines."""
