"""Structured Streaming jobs over access-log lines."""
