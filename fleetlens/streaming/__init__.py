"""Structured Streaming jobs with event-time semantics and restartable output."""
