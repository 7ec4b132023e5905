"""Column expressions for timestamps, addresses and numbers, using only built-in Spark functions."""
