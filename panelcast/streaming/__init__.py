"""Structured Streaming jobs that keep booking and report tables up to date."""
