"""Structured Streaming versions of the loader, data quality screening and monitors."""
