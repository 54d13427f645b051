"""Structured Streaming jobs over landing folders of delivery files."""
