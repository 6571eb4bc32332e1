"""Column expressions: time cuts and parsing, flags, classification metrics."""
