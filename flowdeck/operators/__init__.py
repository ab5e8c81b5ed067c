"""Operators: reusable DataFrame transformations built from Spark primitives."""
