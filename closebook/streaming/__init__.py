"""Streaming ledger ingestion and period publishing."""
