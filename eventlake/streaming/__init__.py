"""Structured Streaming jobs that land topics and change logs in lake tables."""
