"""Column expressions: keys, names and labels, numeric values."""
