"""Column expressions for unit conversion, dates and times, and null handling."""
