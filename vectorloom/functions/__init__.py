"""Column expressions and aggregates used by the operators and jobs."""
