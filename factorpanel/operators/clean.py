"""Cleaning of entity-year tables.

The inputs repeat rows exactly, repeat keys with different measures and carry NULL
periods.  :func:`clean_rows` gives the tables the index and comparison tables use:
NULL periods dropped, exact repeats counted once, and keys that still repeat (their
rows disagree) dropped entirely, since no row can be preferred.

It is one aggregation on the key: for each key the smallest and largest row
(as structs) are kept, and the key survives only if they are equal, i.e. all its
rows are identical.  Rows are dealt by key first: few keys repeat, and combining
them in each input split would sort the whole split in a task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.session import dealt_by


def clean_rows(df: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """Drop NULL periods, count exact repeats once, drop keys whose rows disagree."""
    on = [*keys, period]
    rest = [c for c in df.columns if c not in on]
    present = df.where(F.col(period).isNotNull()).repartition(*on)
    if not rest:
        return present.select(*on).distinct()
    row = F.struct(*[F.col(c) for c in rest])
    grouped = present.groupBy(*on).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        *on, *[F.col(f"_lo.{c}").alias(c) for c in rest]
    ).select(*df.columns)


def duplicate_keys(df: DataFrame, cols: Sequence[str], drop_null: Sequence[str] = ()) -> DataFrame:
    """Values of ``cols`` that occur in more than one row, with their count ``n``.

    Rows where any column of ``drop_null`` is NULL are ignored; NULLs in other
    columns form one group, as in SQL grouping.  Rows are dealt by ``cols`` first: nearly
    all values are distinct, so counting them per input split would only fill its memory.
    """
    rows = df
    for c in drop_null:
        rows = rows.where(F.col(c).isNotNull())
    return dealt_by(rows.select(*cols), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
