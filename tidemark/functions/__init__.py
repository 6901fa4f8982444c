"""Column-level helpers: scalar functions and calendar rules."""
