"""Column expressions, and the small batch routines that operators run inside tasks."""
