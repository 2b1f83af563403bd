"""Batch jobs that compose operators and publish their output to a directory."""
