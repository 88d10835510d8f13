"""Constraint checks.  Each returns a DataFrame of violations (empty when the
constraint holds); ``require_*`` helpers turn violations into an error.

Key checks aggregate only the key columns, so a uniqueness check on a wide table
shuffles a few bytes per row, and partial aggregation absorbs a hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.errors import MigrationError


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def key_text(cols: list[str]) -> Column:
    """Key parts as text joined by commas (binary parts as lowercase hex)."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, and rows with a NULL key part.

    Columns: the key columns, ``rows`` (rows holding the value) and ``null_key``.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("null_key", _any_null(keys))
        .where((F.col("rows") > 1) | F.col("null_key"))
    )


def check_unique(df: DataFrame, cols: list[str]) -> DataFrame:
    """Values of ``cols`` held by more than one row; rows with a NULL part never conflict."""
    return (
        df.where(~_any_null(cols))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_not_null(df: DataFrame, cols: list[str], table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, null_count`` (also when zero)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(cols)}, {stacked}) as (column_name, null_count)"),
    )


def check_max_length(df: DataFrame, limits: dict[str, int], id_col: str) -> DataFrame:
    """Rows whose text exceeds its limit, counted in characters: ``id, column_name, length``."""
    parts = [
        df.where(F.length(c) > n).select(F.col(id_col).alias("id"), F.lit(c).alias("column_name"), F.length(c).alias("length"))
        for c, n in limits.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise when the violations DataFrame has any row (stops at the first one)."""
    bad = violations.take(1)
    if bad:
        raise MigrationError(f"{message}: {bad[0].asDict()}")


def require_primary_key(df: DataFrame, keys: list[str], label: str) -> None:
    """Fail when a key value repeats or has a NULL part."""
    require_empty(check_primary_key(df.select(*keys), keys), f"{label}: repeated or null key {tuple(keys)}")
