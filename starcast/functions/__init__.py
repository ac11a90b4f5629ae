"""Column expressions for type conversion, rating arithmetic and similarity metrics."""
