"""Column expressions: JSON line checks, typed value extraction and business rules."""
