"""Column expressions used by the loaders, models and checks.

All are built from ``pyspark.sql.functions`` so they stay inside the JVM and
whole-stage code generation.
"""
