"""Column expressions: parsing, exact rounding, formatting, timestamps and vectors."""
