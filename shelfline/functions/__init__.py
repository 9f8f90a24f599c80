"""Column expressions, and the per-document HTML matcher that has no built-in equivalent."""
