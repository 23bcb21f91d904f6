"""Configuration tables (blueprints, mappings, routes, cursors) are a few rows written by people.

They may be broadcast or read to the driver to shape a plan, but only after
their size is checked, so a table that grew by mistake fails loudly instead
of flooding every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

MAX_CONFIG_ROWS = 10_000


def small(df: DataFrame, limit: int = MAX_CONFIG_ROWS) -> DataFrame:
    """``df`` after checking it holds at most ``limit`` rows; safe to broadcast or collect."""
    n = df.limit(limit + 1).count()
    if n > limit:
        raise ValueError(f"configuration table has more than {limit} rows; refusing to broadcast it")
    return df


def rows(df: DataFrame, limit: int = MAX_CONFIG_ROWS) -> list:
    """The rows of a checked small configuration table."""
    return small(df, limit).collect()
