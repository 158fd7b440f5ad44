"""Column expressions: ids, stages, JSON field pairing and scaling."""
