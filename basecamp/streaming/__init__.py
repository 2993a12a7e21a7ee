"""Structured Streaming jobs that keep booking aggregates current as raw rows arrive."""
