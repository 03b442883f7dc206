"""Column expressions for string parsing, date arithmetic, item names and quantities."""
