"""Reusable DataFrame operators: enrichment, filters, dimensions, skew-safe sequences, as-of lookup."""
