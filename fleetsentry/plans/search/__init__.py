"""Searching and summarising the archive of log documents."""
