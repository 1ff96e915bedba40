"""Column expressions for text cleaning, cell parsing, name similarity and the audit rules."""
