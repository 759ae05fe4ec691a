"""Column expressions: epoch arithmetic, text splitting, strict parsing and number formatting."""
