"""Column expressions: CSV line splitting, strict number parsing and column-name handling."""
