"""Structured Streaming loads and running counts over element rows."""
