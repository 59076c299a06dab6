"""Column expressions and the per-value strict JSON helpers."""
