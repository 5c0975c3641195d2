"""Column expressions for exact decimal arithmetic, dates and JSON parsing."""
