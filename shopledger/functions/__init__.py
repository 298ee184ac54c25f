"""Column expressions for timestamps, strict JSON parsing, sales metrics, and spelling and contact normalization."""
