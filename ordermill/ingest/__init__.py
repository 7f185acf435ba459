"""Ingestion of landed files and their events into raw rows: routing, CSV parsing and the ledger."""
