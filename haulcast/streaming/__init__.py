"""Structured Streaming jobs that incrementally process new files and rows."""
