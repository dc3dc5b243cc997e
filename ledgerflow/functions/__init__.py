"""Column expressions: strict JSON field access, amounts, dates and text formatting."""
