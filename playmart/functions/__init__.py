"""Column expressions: time, text, JSON values and row identity."""
