"""Window operators over each entity's series.

Every window is partitioned by the entity ``keys``, so each entity's rows are
processed by one task and entities spread over the cluster.  A window without keys
runs in a single partition; that is the single-series case and only suits small
inputs.  Periods sort ascending with NULLs last.

Trends count rows, not periods: a missing year makes its neighbours adjacent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factorpanel.functions.numeric import ratio, round_half_away, whole_half_away


def entity_window(keys: Sequence[str] = ()) -> WindowSpec:
    """``Window.partitionBy(*keys)``: the whole series of an entity."""
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def ordered_window(keys: Sequence[str] = (), period: str = "year") -> WindowSpec:
    """The entity's rows in period order, NULL periods last."""
    return entity_window(keys).orderBy(F.col(period).asc_nulls_last())


# Scale of the decimal used for exact sums of measures: values keep 10 decimal places
# (their shortest decimal form), and magnitudes up to 1e27 fit.
SUM_DECIMAL = "decimal(38,10)"


def exact_sum(col: str | Column) -> Column:
    """Sum of a double column computed exactly in decimal, returned as the nearest double.

    A double sum depends on the order in which a task adds the rows, which is not
    fixed inside a window partition, so a total sitting next to a rounding boundary
    could round either way between runs or task retries.  Summing the values as
    decimals is exact and order-free.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(SUM_DECIMAL))


def share_of_total(df: DataFrame, col: str, out: str, keys: Sequence[str] = ()) -> DataFrame:
    """``out`` = r1(v * 100 / sum of the entity's non-NULL v); NULL where v is NULL or the sum is zero."""
    total = exact_sum(col).over(entity_window(keys)).cast("double")
    return df.withColumn(out, round_half_away(ratio(F.col(col) * F.lit(100.0), total), 1))


def cumulative_stock(
    df: DataFrame,
    flow: str,
    out: str,
    opening: float = 4062.0,
    keys: Sequence[str] = (),
    period: str = "year",
) -> DataFrame:
    """``out`` = opening + running sum of non-NULL ``flow`` up to and including the period.

    The frame is a range over periods, so rows with the same period share a total,
    and NULL periods (sorted last) share the total of all the entity's rows.  No
    depreciation is applied.
    """
    frame = ordered_window(keys, period).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.coalesce(exact_sum(F.col(flow).cast("double")).over(frame).cast("double"), F.lit(0.0))
    return df.withColumn(out, F.lit(float(opening)) + running)


def first_value(col: str, keys: Sequence[str] = (), period: str = "year") -> Column:
    """Value of ``col`` in the entity's earliest period, NULL if that value is NULL."""
    return F.min_by(F.col(col), F.col(period)).over(entity_window(keys))


def index_to_first(df: DataFrame, col: str, out: str, keys: Sequence[str] = (), period: str = "year") -> DataFrame:
    """``out`` = r0(100 * v / v of the earliest period) as an integer, whatever that period is."""
    return df.withColumn(out, whole_half_away(ratio(F.col(col), first_value(col, keys, period), 100.0)))


def index_to_base(
    df: DataFrame,
    cols: dict[str, str],
    base,
    keys: Sequence[str] = (),
    period: str = "year",
    whole: bool = False,
) -> DataFrame:
    """Rebase each ``{column: output}`` so the base period equals 100.

    ``base`` is a literal period or a column (for example a per-scenario base year).
    Entities without a base-period row are dropped; a NULL or zero base value makes
    that output NULL in every period.  ``whole=True`` rounds half away from zero to
    an integer.
    """
    w = entity_window(keys)
    base_col = base if isinstance(base, Column) else F.lit(base)
    at_base = F.col(period) == base_col
    # all base values in one window pass over the entity
    base_values = {f"_base_{i}": F.max(F.when(at_base, F.col(col))).over(w) for i, col in enumerate(cols)}
    flagged = df.withColumns({"_has_base": F.max(at_base.cast("int")).over(w), **base_values})
    outputs = {}
    for i, (col, out) in enumerate(cols.items()):
        value = ratio(F.col(col), F.col(f"_base_{i}"), 100.0)
        outputs[out] = whole_half_away(value) if whole else value
    return flagged.where(F.col("_has_base") == 1).withColumns(outputs).drop("_has_base", *base_values)


def moving_average(col: str | Column, keys: Sequence[str] = (), period: str = "year", half_width: int = 1) -> Column:
    """Mean of the non-NULL values of the previous, current and next rows (``half_width`` each side)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c).over(ordered_window(keys, period).rowsBetween(-half_width, half_width))


def centered_moving_average(
    df: DataFrame, col: str, out: str, keys: Sequence[str] = (), period: str = "year", half_width: int = 1
) -> DataFrame:
    """``out`` = centred moving average of ``col``; the end rows average fewer rows."""
    return df.withColumn(out, moving_average(col, keys, period, half_width))


def trend_gap(
    df: DataFrame, col: str, out: str, keys: Sequence[str] = (), period: str = "year", trend: str | None = None
) -> DataFrame:
    """``out`` = value minus its centred moving average, in the value's units."""
    trend_col = F.col(trend) if trend else moving_average(col, keys, period)
    return df.withColumn(out, F.col(col) - trend_col)


def trim_endpoints(df: DataFrame, keys: Sequence[str] = (), period: str = "year") -> DataFrame:
    """Keep rows strictly between the entity's first and last period; NULL periods are dropped."""
    w = entity_window(keys)
    return (
        df.withColumn("_first", F.min(period).over(w))
        .withColumn("_last", F.max(period).over(w))
        .where((F.col(period) > F.col("_first")) & (F.col(period) < F.col("_last")))
        .drop("_first", "_last")
    )


def period_bounds(df: DataFrame, keys: Sequence[str] = (), period: str = "year") -> DataFrame:
    """First and last non-NULL period per entity."""
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(F.min(period).alias("first_year"), F.max(period).alias("last_year"))
