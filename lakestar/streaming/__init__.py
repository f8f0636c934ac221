"""Structured Streaming versions of the arrival jobs."""
