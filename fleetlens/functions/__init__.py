"""Column expressions for time arithmetic, geometry and result formatting."""
