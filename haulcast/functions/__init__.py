"""Column expressions and distributed statistics shared across jobs."""
