"""Analyst-facing fact and dimension tables derived from the silver layer."""
