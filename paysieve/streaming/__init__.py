"""Restartable Structured Streaming jobs that read a topic and update tables incrementally."""
