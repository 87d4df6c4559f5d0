"""Column expressions that use only Spark built-in functions."""
