"""Column expressions built only from Spark built-in functions. Columns are passed by name."""
