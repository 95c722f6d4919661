"""Data tests: not-NULL, uniqueness and a column contract.

Each check returns the offending rows or keys, so an empty result is a pass.  The
counting checks are single aggregations that combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.operators.clean import duplicate_keys


class ContractError(ValueError):
    """A DataFrame lacks columns that its consumers require."""


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL, with all their columns."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values of ``cols`` that occur more than once, with count ``n``; rows with a NULL in ``cols`` are ignored."""
    return duplicate_keys(df, cols, drop_null=cols)


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` that occur more than once, with count ``n``; NULLs group together."""
    return duplicate_keys(df, cols)


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise :class:`ContractError` naming every required column that ``df`` lacks; extras are allowed."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ContractError("missing required columns: " + ", ".join(missing))


def audit_contract(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Check ``required`` columns, then one row per column: ``column_name``, ``row_count``, ``null_count``.

    All counts come from one aggregation pass over ``df``.
    """
    require_columns(df, required)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(required)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"), F.col(f"_null_{i}").alias("null_count"))
            for i, c in enumerate(required)
        ]
    )
    return counts.select(F.inline(entries))
