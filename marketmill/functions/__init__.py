"""Column-expression building blocks and the executor-side HTML element finder."""
