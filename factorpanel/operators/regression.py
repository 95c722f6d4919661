"""Least-squares fits per entity.

Spark's ``regr_*`` aggregates combine map-side, so a fit over any number of rows is
one hash aggregation on the entity keys.  They count only pairs where both values
are non-NULL and give NULL for fewer than two pairs or a constant regressor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _grouped(df: DataFrame, keys: Sequence[str]):
    return df.groupBy(*keys) if keys else df.groupBy()


def ols_slope(df: DataFrame, y: str, x: str, keys: Sequence[str] = (), out: str = "slope") -> DataFrame:
    """Least-squares slope of ``y`` (dependent) on ``x`` per entity."""
    return _grouped(df, keys).agg(F.regr_slope(F.col(y), F.col(x)).alias(out))


def ols_intercept(df: DataFrame, y: str, x: str, keys: Sequence[str] = (), out: str = "intercept") -> DataFrame:
    """Least-squares intercept of ``y`` (dependent) on ``x`` per entity."""
    return _grouped(df, keys).agg(F.regr_intercept(F.col(y), F.col(x)).alias(out))


def ols_fit(df: DataFrame, y: str, x: str, keys: Sequence[str] = ()) -> DataFrame:
    """Slope, intercept and number of pairs in one pass."""
    return _grouped(df, keys).agg(
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_count(F.col(y), F.col(x)).alias("n_obs"),
    )
