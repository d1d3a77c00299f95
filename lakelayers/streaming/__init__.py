"""Continuous versions of the landing, cleaning and monitoring jobs (Structured Streaming)."""
