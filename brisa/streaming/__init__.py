"""Structured Streaming jobs and the runner that drives them to completion."""
