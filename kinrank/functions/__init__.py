"""Column expressions: parsing, hashing, rounding and vector arithmetic."""
