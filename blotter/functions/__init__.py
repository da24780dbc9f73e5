"""Column expressions: parsing, keys, labels, time arithmetic and measures."""
