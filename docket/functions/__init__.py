"""Column expressions and value domains used across the jobs."""
