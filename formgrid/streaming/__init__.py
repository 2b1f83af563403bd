"""Structured Streaming jobs over the attribute and record change logs."""
