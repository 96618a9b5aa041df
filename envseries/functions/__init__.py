"""Column expressions: calendar arithmetic, text normalisation and JSON paths."""
