"""Structured Streaming jobs over folders of change deliveries."""
