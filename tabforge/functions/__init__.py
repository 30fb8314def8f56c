"""Column expressions: safe casts, unsigned truncation, link functions, losses."""
