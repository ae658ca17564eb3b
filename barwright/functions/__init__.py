"""Column expressions for text parsing, timestamp arithmetic and prices, using Spark's built-in functions."""
