"""Structured Streaming jobs that classify incoming exports and incrementally update stored tables."""
