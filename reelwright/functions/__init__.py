"""Column expressions for text, titles, JSON, times and vectors."""
