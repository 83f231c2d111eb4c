"""Structured Streaming jobs over the status feed and landed export files."""
