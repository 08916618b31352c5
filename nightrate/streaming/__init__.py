"""Structured Streaming jobs that read incoming scrapes and requests from file sources."""
