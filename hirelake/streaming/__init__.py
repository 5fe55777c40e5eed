"""Structured Streaming jobs over landed feed payloads."""
