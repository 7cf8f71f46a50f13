"""Analyses implemented as DataFrame transformations, with one package per domain.

In each package, `queries` applies the transformations to the input tables in a data directory, and
`sql` provides independent DuckDB reference queries for the tests.
"""
