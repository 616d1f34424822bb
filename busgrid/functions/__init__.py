"""Column expressions shared by the operators.

Each helper returns a built-in Spark ``Column`` so the work stays inside the
JVM and whole-stage code generation; none of them call Python per row.
"""
