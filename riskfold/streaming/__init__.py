"""Structured Streaming jobs that keep the layers current as rows arrive."""
