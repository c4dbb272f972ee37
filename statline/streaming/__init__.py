"""Structured Streaming jobs over the meter status feed and the fare feed."""
