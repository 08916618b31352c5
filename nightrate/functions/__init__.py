"""Column expressions: text, JSON, geometry, rounding and error metrics."""
