"""Structured Streaming versions of the ledger loads and monitors."""
