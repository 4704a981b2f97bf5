"""Scalar functions as Spark column expressions, with NumPy equivalents for use inside tasks."""
