"""Column expressions for basketball statistics."""
