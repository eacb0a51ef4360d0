"""Column expressions for dates, numbers, text and deterministic random values. None uses a Python UDF."""
