"""Structured Streaming jobs over event-log files as they arrive."""
