"""Column expressions built from Spark's built-in functions. Unparseable input returns null instead of raising."""
