"""Detection rules and the analyses that correlate, enrich and aggregate their alerts."""
