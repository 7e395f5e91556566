"""Structured Streaming jobs with exactly-once writes across restarts."""
