"""Structured Streaming jobs on log lines and on the live feed."""
