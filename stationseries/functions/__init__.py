"""Column expressions built only from Spark's built-in functions.

They stay inside whole-stage code generation and never call Python per row.
"""
