"""Column expressions for string parsing, date arithmetic, exact ratios and text processing."""
