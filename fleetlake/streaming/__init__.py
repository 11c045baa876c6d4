"""Structured Streaming jobs over the raw reading feed."""
