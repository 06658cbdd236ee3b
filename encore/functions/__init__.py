"""Column expressions: JSON parsing and coercion, time conversion, labels."""
