"""Parsing of raw lines and topic messages into typed events, and ingest quality checks."""
