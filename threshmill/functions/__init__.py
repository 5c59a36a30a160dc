"""Column expressions, and the small Arrow kernels for work that no built-in expresses."""
