"""Structured Streaming jobs that keep ping reports up to date."""
