"""Declared schemas and readers of the source tables."""
