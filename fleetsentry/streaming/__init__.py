"""Structured Streaming jobs. Each runs live or processes a backlog, and resumes on restart."""
