"""Data sources and sinks: tables, topics, log files and stored results.

Atomic writes are committed with a rename. Like Spark's streaming checkpoints, they require a file
system that supports atomic renames.
"""
