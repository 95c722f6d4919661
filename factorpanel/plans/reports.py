"""Chart-ready datasets and summaries of the production model.

The tables behind the charts stay distributed: curves are generated per entity from
the fitted parameters, line charts and scatter points are built by expanding each
row of the model series, and the summaries are single aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.functions.numeric import power

# Grid of labor-to-capital ratios for the average-product curves: x = start + step * i.
CURVE_START = 0.2
CURVE_STEP = 0.005
CURVE_POINTS = 160

# The four line charts of the model series: chart name and its measures.
CHART_MEASURES = [
    ("I", ["capital_norm", "labor_norm", "product_norm"]),
    ("II", ["product_norm", "product_model"]),
    ("III", ["product_gap", "product_model_gap"]),
    ("IV", ["product_model_error"]),
]

SCATTER_MEASURES = ["labor_productivity", "capital_turnover"]


def _curve(estimates: DataFrame, out: str, exponent, keys: Sequence[str], start: float, step: float, points: int) -> DataFrame:
    # Each entity's row expands into the grid in place; no join is needed.
    grid = estimates.select(*keys, "alpha", "scale", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = F.lit(float(start)) + F.lit(float(step)) * F.col("i").cast("double")
    with_x = grid.withColumn("x", x)
    return with_x.select(*keys, "i", "x", (F.col("scale") * power("x", exponent)).alias(out))


def labor_productivity_curve(
    estimates: DataFrame,
    keys: Sequence[str] = ("entity_id",),
    start: float = CURVE_START,
    step: float = CURVE_STEP,
    points: int = CURVE_POINTS,
) -> DataFrame:
    """Average product of labor P/L = scale * x**(-alpha) at x = L/C on the grid, per entity."""
    return _curve(estimates, "labor_productivity", -F.col("alpha"), keys, start, step, points)


def capital_productivity_curve(
    estimates: DataFrame,
    keys: Sequence[str] = ("entity_id",),
    start: float = CURVE_START,
    step: float = CURVE_STEP,
    points: int = CURVE_POINTS,
) -> DataFrame:
    """Average product of capital P/C = scale * x**(1 - alpha) at x = L/C on the grid, per entity."""
    return _curve(estimates, "capital_productivity", F.lit(1.0) - F.col("alpha"), keys, start, step, points)


def chart_series(series: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """Long ``(*keys, chart, period, measure, value)``: eight rows per model-series row, real periods.

    Chart I: the three rebased factors; II: actual and modelled product; III: the two
    gaps (index points); IV: the model error (a fraction).
    """
    entries = F.array(
        *[
            F.struct(F.lit(chart).alias("chart"), F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
            for chart, measures in CHART_MEASURES
            for m in measures
        ]
    )
    return series.select(*keys, period, F.inline(entries)).select(*keys, "chart", period, "measure", "value")


def productivity_scatter(series: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """Two points per row: labor productivity and capital turnover against x = L/C."""
    entries = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col("capital_labor_ratio").alias("x"), F.col(m).alias("y")) for m in SCATTER_MEASURES]
    )
    return series.select(*keys, period, F.inline(entries))


def model_error_summary(series: DataFrame, keys: Sequence[str] = ("entity_id",)) -> DataFrame:
    """Per entity: rows, rows with an error, mean and largest absolute relative error."""
    err = F.abs(F.col("product_model_error"))
    grouped = series.groupBy(*keys) if keys else series.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("n_years"),
        F.count("product_model_error").alias("n_error"),
        F.avg(err).alias("mean_abs_error"),
        F.max(err).alias("max_abs_error"),
    )


def alpha_quantiles(estimates: DataFrame, keys: Sequence[str] = ("scenario",), accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and median of ``alpha`` across entities, per ``keys``.

    ``percentile_approx`` keeps a bounded sketch per group, so the cost does not grow
    with the number of entities; with ``accuracy`` = 10,000 the rank error is at most
    n / 10,000, and each returned value is one of the group's alphas.
    """
    fitted = estimates.where(F.col("alpha").isNotNull())
    q = F.percentile_approx("alpha", [0.1, 0.5, 0.9], accuracy)
    return (
        fitted.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_entities"), q.alias("_q"))
        .select(
            *keys,
            "n_entities",
            F.col("_q")[0].alias("alpha_q10"),
            F.col("_q")[1].alias("alpha_q50"),
            F.col("_q")[2].alias("alpha_q90"),
        )
    )


def scenario_fit_summary(estimates: DataFrame, keys: Sequence[str] = ("scenario",)) -> DataFrame:
    """Per scenario: entities fitted, fits defined, exponents in [0, 1], mean pairs and the alpha range.

    A quick comparison of input layouts: a scenario whose capital exponents fall
    outside [0, 1] for many entities has inputs that do not fit the constant-returns
    model.  One aggregation; every figure is exact.
    """
    alpha = F.col("alpha")
    return estimates.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.count(alpha).alias("n_fitted"),
        F.count_if((alpha >= 0) & (alpha <= 1)).alias("n_alpha_in_unit_interval"),
        F.avg("n_obs").alias("mean_n_obs"),
        F.min(alpha).alias("min_alpha"),
        F.max(alpha).alias("max_alpha"),
    )


def series_coverage(observations: DataFrame) -> DataFrame:
    """Per series code as stored: rows, year span and number of distinct entities.

    Two aggregations: per (code, entity) the row count and year span, combined
    map-side, then per code.  The entity count this gives is exact; it is cheaper
    than a distinct-count sketch at scale because a sketch keeps a fixed-size buffer
    per code in every map task (tens of kilobytes at a 0.5% error), while the first
    aggregation only ships the (code, entity) pairs a task actually saw.  A code that
    holds a large share of the feed spreads over its entities in the first step.
    """
    per_entity = observations.groupBy("series_code", "entity_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("year").alias("_first"),
        F.max("year").alias("_last"),
    )
    return per_entity.groupBy("series_code").agg(
        F.sum("_n").alias("n_rows"),
        F.min("_first").alias("first_year"),
        F.max("_last").alias("last_year"),
        F.count("entity_id").alias("approx_entities"),
    )
