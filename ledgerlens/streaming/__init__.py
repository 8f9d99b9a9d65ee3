"""Structured Streaming jobs that keep ledger results current as rows arrive."""
