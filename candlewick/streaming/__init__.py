"""Structured Streaming jobs over the live trade feed."""
