"""Column expressions for timestamps, JSON values and service metrics."""
