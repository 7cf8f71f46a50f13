"""Column expressions that use only built-in functions and never fail on malformed input."""
