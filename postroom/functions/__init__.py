"""Column expressions for addresses, headers, labels, text and timestamps."""
