"""Structured Streaming jobs: fact append and running aggregates."""
