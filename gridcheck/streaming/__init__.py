"""Structured Streaming jobs over a landing folder of meter reading files."""
