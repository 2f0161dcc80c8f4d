"""The analyses: one function per question, plus a job reading stored tables.

Each analysis module exposes pure ``DataFrame -> DataFrame`` functions whose
constants are parameters, and ``*_job(spark, folder)`` functions that read the
landed tables from ``folder`` and run them. Some queries also ship a DuckDB
SQL statement (``*.sql`` beside the module) stating the same result over the
raw tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
