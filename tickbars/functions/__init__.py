"""Column expressions for numbers, timestamps and JSON. Invalid input yields null, never an error."""
