"""Column expressions, plus a few scalar helpers that have no built-in Spark equivalent."""
