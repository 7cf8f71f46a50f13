"""Idempotent batch jobs that maintain persisted tables."""
