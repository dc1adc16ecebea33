"""Column expressions for labels, trade units, numbers, timestamps, paths and JSON fields."""
