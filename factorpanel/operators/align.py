"""Selecting series and aligning them on entity and period.

Joins are plain equi-joins on ``[*keys, period]``; Spark picks the algorithm from
runtime sizes (adaptive execution turns a join into a broadcast only when the
measured side is small), so no side is broadcast on trust.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def on_columns(keys: Sequence[str] = ("entity_id",), period: str = "year") -> list[str]:
    return [*keys, period]


def find_columns(named: DataFrame, tables: Mapping[str, DataFrame]) -> tuple[list[tuple[str, str]], list[str]]:
    """The ``table_name`` and ``column_name`` pairs in ``named`` that ``tables`` have, and those that they lack.

    There are at most as many pairs as the tables have columns.  Of the lacking ones, the first 20
    are given, as ``table.column``, for an error message.
    """
    known = F.lit(False)
    for name, df in tables.items():
        known = known | ((F.col("table_name") == name) & F.col("column_name").isin(df.columns))
    pairs = named.select("table_name", "column_name", F.coalesce(known, F.lit(False)).alias("known")).distinct()
    missing = pairs.where("NOT known").orderBy("table_name", "column_name").limit(20).collect()
    found = pairs.where("known").collect()
    return sorted((r["table_name"], r["column_name"]) for r in found), [f"{r['table_name']}.{r['column_name']}" for r in missing]


def columns_as_rows(
    tables: Mapping[str, DataFrame],
    columns: Sequence[tuple[str, str]],
    keys: Sequence[str] = ("entity_id",),
    period: str = "year",
) -> DataFrame:
    """``(table_name, column_name, *keys, period, value)`` for each value of the named columns; one scan a table."""
    if not columns:
        none = F.lit(None).cast("string")
        empty = next(iter(tables.values())).limit(0)
        return empty.select(none.alias("table_name"), none.alias("column_name"), *keys, period, none.cast("double").alias("value"))
    parts = []
    for table in sorted({t for t, _ in columns}):
        own = [c for t, c in columns if t == table]
        df = tables[table].select(*keys, period, *(F.col(c).cast("double").alias(c) for c in own))
        long = df.unpivot([*keys, period], own, "column_name", "value")
        parts.append(long.select(F.lit(table).alias("table_name"), "column_name", *keys, period, "value"))
    return reduce(DataFrame.unionByName, parts)


def stage_long_series(df: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """Canonical ``(*keys, period, series_code, value)`` view of a long table; no casts or filters."""
    return df.select(*keys, period, "series_code", "value")


def select_wide_series(
    df: DataFrame, column: str, alias: str, keys: Sequence[str] = ("entity_id",), period: str = "year"
) -> DataFrame:
    """One measure of a wide table renamed to its role."""
    return df.select(*keys, period, F.col(column).alias(alias))


def select_long_series(
    df: DataFrame, code: str, alias: str, keys: Sequence[str] = ("entity_id",), period: str = "year"
) -> DataFrame:
    """Rows whose ``series_code`` equals ``code`` exactly, with ``value`` renamed to ``alias``.

    The comparison is exact: case, spaces and hyphens matter.  The filter reaches the
    Parquet scan as a pushed predicate.
    """
    return df.where(F.col("series_code") == F.lit(code)).select(*keys, period, F.col("value").alias(alias))


def align_series(*dfs: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """Inner join of series on ``[*keys, period]``.

    A period missing from any input disappears, NULL periods never match, and
    repeated periods multiply.
    """
    on = on_columns(keys, period)
    out = dfs[0]
    for other in dfs[1:]:
        out = out.join(other, on, "inner")
    return out


def join_on_timeline(spine: DataFrame, *dfs: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """Left-join series to an anchor timeline, NULL where a period is missing."""
    on = on_columns(keys, period)
    out = spine
    for other in dfs:
        out = out.join(other, on, "left")
    return out


def attach_parameters(df: DataFrame, params: DataFrame, keys: Sequence[str] = ("entity_id",)) -> DataFrame:
    """Put each entity's parameter row beside every one of its rows.

    With keys this is an inner equi-join (entities without parameters drop out).
    Without keys ``params`` is the small parameter table of a single series: each of its
    rows (usually one) is put beside every row, and an empty one empties the result.
    """
    if keys:
        return df.join(params, list(keys), "inner")
    return df.crossJoin(params)


def sort_by_period(df: DataFrame, keys: Sequence[str] = (), period: str = "year") -> DataFrame:
    """Final output order: by entity keys, then ascending period with NULLs last.

    Sorting is a global range-partitioned shuffle, so it belongs only at the very end
    of a job whose consumer needs ordered rows; intermediate results stay unordered.
    """
    return df.orderBy(*keys, F.col(period).asc_nulls_last())


def base_period_values(
    df: DataFrame, cols: Sequence[str], base, keys: Sequence[str] = ("entity_id",), period: str = "year"
) -> DataFrame:
    """The values of ``cols`` in the base period, as ``base_<col>``, one row per entity with such a row."""
    return df.where(F.col(period) == F.lit(base)).select(*keys, *[F.col(c).alias(f"base_{c}") for c in cols])
