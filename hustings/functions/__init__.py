"""Column expressions: dates, value ranges, parsing and text."""
