"""Column expressions for parsing numbers, dates and JSON from strings."""
