"""Column expressions shared by the analyses.

Every helper takes and returns :class:`pyspark.sql.Column`, so it stays inside
whole-stage code generation; nothing here evaluates rows in Python except the
Student t helpers in :mod:`meridian.functions.distributions`, which run on
already aggregated rows.
"""
