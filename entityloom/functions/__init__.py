"""Column helpers shared by the operators: JSON values, times, paths and globs."""
