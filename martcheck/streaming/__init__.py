"""Structured Streaming jobs that keep results current as transfers arrive."""
