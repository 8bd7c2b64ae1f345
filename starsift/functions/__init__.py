"""Column expressions that define each business rule once, using only Spark built-ins."""
