"""Column expressions, and NumPy kernels that process one block of rows inside a task."""
