"""Constant-returns production function over a panel of entities.

With C = capital, L = labor and P = product, for every entity (and scenario):

1. assemble C, L and P on common years (:func:`assemble_inputs`);
2. rebase each so the base year is 100 (:func:`normalize_inputs`);
3. add factor ratios and the three-row trend and gap of P (:func:`productivity_metrics`);
4. regress ln(P/L) on ln(C/L): ``alpha`` is the slope (the capital exponent, labor's
   is 1 - alpha) and ``scale`` = exp(intercept) (:func:`production_estimates`);
5. P' = scale * C**alpha * L**(1 - alpha) with its trend, gap and relative error
   (:func:`production_series`).

Steps 1-5 share one partitioning: the assembled factor rows are hash-partitioned
by the entity keys once, and the assembly, the rebasing, the trends and the fit all
group or window by a superset of those keys, so they run in the same stage.  The fit inside
:func:`production_series` is a window aggregate, not a join back to a separate
estimates table, which would scan and shuffle the inputs again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.numeric import log_value, production_output, ratio, relative_error
from factorpanel.operators.align import columns_as_rows, find_columns
from factorpanel.operators.series import entity_window, index_to_base, moving_average, ordered_window
from factorpanel.session import dealt_by
from factorpanel.sources.schemas import SCENARIOS

FACTORS = ("capital", "labor", "product")

METRIC_COLUMNS = [
    "capital_norm",
    "labor_norm",
    "product_norm",
    "labor_capital_intensity",
    "labor_productivity",
    "capital_labor_ratio",
    "capital_turnover",
    "product_trend",
    "product_gap",
]

MODEL_COLUMNS = [
    *METRIC_COLUMNS,
    "product_model",
    "product_model_trend",
    "product_model_gap",
    "product_model_error",
]

#: A scenario specification is broadcast only after its rows were counted and are no more than this.
BROADCAST_SPECS = 100_000

SPEC_COLUMNS = ["scenario", "base_year", "factor", "layout", "table_name", "column_name", "source", "series_code"]


class ScenarioError(ValueError):
    """A scenario names a table or column that is not available."""


def scenario_spec_rows(name: str, base_year: int, factors: Mapping[str, Mapping[str, str | None]]) -> list[tuple]:
    """Rows of a scenario specification table for one scenario.

    ``factors`` maps ``capital``, ``labor`` and ``product`` to a dict with ``layout``
    (``wide`` or ``long``) and either ``table_name`` and ``column_name`` (wide) or
    ``source`` and ``series_code`` (long).
    """
    rows = []
    for factor in FACTORS:
        f = factors[factor]
        rows.append(
            (
                name,
                int(base_year),
                factor,
                f["layout"],
                f.get("table_name") or ("observations" if f["layout"] == "long" else None),
                f.get("column_name"),
                f.get("source"),
                f.get("series_code"),
            )
        )
    return rows


def long_codes(specs: Sequence[tuple]) -> list[str]:
    """Distinct series codes that the long factors of specification rows read."""
    rows = [dict(zip(SPEC_COLUMNS, r, strict=True)) for r in specs]
    return sorted({r["series_code"] for r in rows if r["layout"] == "long" and r["series_code"] is not None})


def _factor_rows(values: DataFrame, specs: DataFrame, small: bool, on: Sequence[str]) -> DataFrame:
    """Each value once for every scenario factor that reads its series."""
    targets = specs.select(*on, "scenario", "base_year", "factor")
    return values.join(F.broadcast(targets) if small else targets, list(on)).drop(*on)


def assemble_inputs(
    specs,
    current: DataFrame,
    wide_sources: Mapping[str, DataFrame],
    keys: Sequence[str] = ("entity_id",),
    period: str = "year",
) -> DataFrame:
    """``(scenario, base_year, *keys, period, capital, labor, product)`` for every scenario.

    ``specs`` is a scenario specification (a DataFrame or rows with the columns of
    :data:`SPEC_COLUMNS`, one row per scenario and factor).  A long factor takes the
    rows of ``current`` (current observations) whose ``series_code`` equals the
    spec's code exactly; a wide factor takes ``column_name`` of
    ``wide_sources[table_name]``.  Each factor is chosen on its own, so one scenario
    may mix layouts.  A spec naming an unavailable table or column raises
    :class:`ScenarioError` naming it.

    A period is kept only when all three factors have it (an inner join); NULL
    values are kept.  Inputs must be unique on ``[*keys, period]`` per series (current
    observations and cleaned tables are).  All scenarios resolve in one aggregation
    on ``(scenario, *keys, period)`` instead of one three-way join per scenario.
    """
    if not isinstance(specs, DataFrame):
        specs = current.sparkSession.createDataFrame(list(specs), SCENARIOS)
    small = specs.count() <= BROADCAST_SPECS
    observed = current.select("series_code", *keys, period, F.col("value").cast("double").alias("value"))
    values = _factor_rows(observed, specs.where("layout = 'long'"), small, ["series_code"])
    wide = specs.where("layout = 'wide'")
    columns, missing = find_columns(wide, wide_sources)
    if missing:
        raise ScenarioError("columns that scenarios name are not available: " + ", ".join(missing))
    if columns:
        measured = columns_as_rows(wide_sources, columns, keys, period)
        values = values.unionByName(_factor_rows(measured, wide, small, ["table_name", "column_name"]))
    present = [F.max(F.when(F.col("factor") == f, F.lit(1))).alias(f"_has_{f}") for f in FACTORS]
    measures = [F.max(F.when(F.col("factor") == f, F.col("value"))).alias(f) for f in FACTORS]
    values = values.where(F.col(period).isNotNull())
    if keys:
        # The factor rows are already unique per scenario, factor, entity and period, so
        # a map-side combine would save nothing.  Partitioning them by the entity keys
        # once serves this grouping and every later window over (scenario, *keys).
        values = dealt_by(values, *keys)
    assembled = values.groupBy("scenario", "base_year", *keys, period).agg(*present, *measures)
    complete = F.lit(True)
    for f in FACTORS:
        complete = complete & F.col(f"_has_{f}").isNotNull()
    return assembled.where(complete).select("scenario", "base_year", *keys, period, *FACTORS)


def normalize_inputs(df: DataFrame, base, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """Rebase capital, labor and product so that the base period is 100 (unrounded).

    ``base`` is a period literal or a column such as ``base_year``.  Entities without
    a base-period row are dropped; a NULL or zero base value makes that measure NULL.
    """
    norm = index_to_base(df, {f: f"{f}_norm" for f in FACTORS}, base, keys, period)
    passthrough = [c for c in df.columns if c not in (*keys, period, *FACTORS)]
    return norm.select(*passthrough, *keys, period, *[f"{f}_norm" for f in FACTORS])


def _metrics(keys: Sequence[str], period: str) -> dict[str, Column]:
    trend = moving_average("product_norm", keys, period)
    return {
        "labor_capital_intensity": ratio("capital_norm", "labor_norm"),
        "labor_productivity": ratio("product_norm", "labor_norm"),
        "capital_labor_ratio": ratio("labor_norm", "capital_norm"),
        "capital_turnover": ratio("product_norm", "capital_norm"),
        "product_trend": trend,
    }


def productivity_metrics(df: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """Add factor ratios and the three-row trend and gap of ``product_norm``.

    ``labor_capital_intensity`` is C/L and ``capital_labor_ratio`` is L/C: the names
    read backwards, the formulas are the rule.  ``product_gap`` is in index points.
    """
    out = df.withColumns(_metrics(keys, period))
    return out.withColumn("product_gap", F.col("product_norm") - F.col("product_trend"))


def _log_pairs() -> tuple[Column, Column]:
    x = log_value(ratio("capital_norm", "labor_norm"))
    y = log_value(ratio("product_norm", "labor_norm"))
    return x, y


# Spread of the log ratios up to which they count as constant: rebasing leaves noise in the last digits.
CONSTANT_WITHIN = 1e-12


def _fit(over=lambda aggregate: aggregate) -> tuple[Column, Column]:
    """Slope and exp(intercept) of the log-linear fit, NULL for a constant regressor; ``over`` applies a window."""
    x, y = _log_pairs()
    used = F.when(y.isNotNull(), x)
    varies = over(F.max(used)) - over(F.min(used)) > CONSTANT_WITHIN
    return F.when(varies, over(F.regr_slope(y, x))), F.when(varies, F.exp(over(F.regr_intercept(y, x))))


def fitted_parameters(df: DataFrame, keys: Sequence[str] = ("entity_id",)) -> DataFrame:
    """Each row with ``alpha`` and ``scale`` of its entity's fit, computed in one pass over the entity."""
    alpha, scale = _fit(lambda aggregate: aggregate.over(entity_window(keys)))
    return df.withColumns({"alpha": alpha, "scale": scale})


def production_estimates(df: DataFrame, keys: Sequence[str] = ("entity_id",)) -> DataFrame:
    """Per entity: ``alpha``, ``scale`` and ``n_obs`` of the log-linear least-squares fit.

    Pairs where either log ratio is undefined (NULL, zero or negative ratio) leave
    the fit; ``n_obs`` counts the pairs used.  Fewer than two pairs or a constant
    regressor give NULL ``alpha`` and ``scale``.
    """
    x, y = _log_pairs()
    alpha, scale = _fit()
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(
        alpha.alias("alpha"),
        scale.alias("scale"),
        F.regr_count(y, x).alias("n_obs"),
    )


def forecast_backtest(df: DataFrame, least: int = 10, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """Each period's product as predicted by the fit of the entity's earlier periods.

    Rows with fewer than ``least`` earlier pairs are left out; ``n_obs`` counts those used.
    ``product_predicted`` is NULL unless capital and labor are positive, and ``forecast_error`` =
    product_predicted / product_norm - 1.  A constant regressor gives NULL ``alpha`` and what follows from it.
    """
    earlier = ordered_window(keys, period).rowsBetween(Window.unboundedPreceding, -1)
    x, y = _log_pairs()
    alpha, scale = _fit(lambda aggregate: aggregate.over(earlier))
    fitted = df.withColumns({"n_obs": F.regr_count(y, x).over(earlier), "alpha": alpha, "_scale": scale}).where(F.col("n_obs") >= least)
    predicted = production_output("capital_norm", "labor_norm", F.col("_scale"), F.col("alpha"), F.lit(1.0) - F.col("alpha"))
    fitted = fitted.withColumn("product_predicted", F.when((F.col("capital_norm") > 0) & (F.col("labor_norm") > 0), predicted))
    return fitted.select(
        *keys, period, "n_obs", "alpha", "product_predicted", relative_error("product_predicted", "product_norm").alias("forecast_error")
    )


#: The two logs of a free fit may share no more than all but this part of their variation.
COLLINEAR_WITHIN = 1e-6


def unrestricted_estimates(df: DataFrame, keys: Sequence[str] = ("entity_id",)) -> DataFrame:
    """Per entity: the capital and labor exponents of a fit that doesn't assume constant returns to scale.

    ln(product) is regressed on ln(capital) and ln(labor), over the rows where all three are positive, from
    the sums of one aggregation.  ``returns_to_scale`` is the sum of the exponents.  All results but ``n_obs``
    are NULL with fewer than three rows, if capital or labor is constant, or if the two nearly determine each
    other; ``r_squared`` is NULL if product is constant.
    """
    capital, labor, product = (F.col(f"{f}_norm") for f in FACTORS)
    used = (capital > 0) & (labor > 0) & (product > 0)
    k, l_, y = (F.when(used, F.ln(c)) for c in (capital, labor, product))

    def varies(c: Column) -> Column:
        return F.max(c) - F.min(c) > CONSTANT_WITHIN

    sums = df.groupBy(*keys).agg(
        F.count(k).alias("n_obs"),
        (varies(k) & varies(l_) & (F.count(k) >= 3)).alias("varied"),
        varies(y).alias("y_varied"),
        *(F.avg(c).alias(f"m{i}") for i, c in zip("kly", (k, l_, y), strict=True)),
        *(F.covar_pop(a, b).alias(name) for name, a, b in (("kk", k, k), ("ll", l_, l_), ("yy", y, y), ("kl", k, l_), ("ky", k, y), ("ly", l_, y))),
    )
    rest = F.expr("kk * ll - kl * kl")
    defined = F.col("varied") & (rest >= COLLINEAR_WITHIN * F.col("kk") * F.col("ll"))
    sums = sums.withColumns(
        {
            "capital_exponent": F.when(defined, F.expr("ky * ll - ly * kl") / rest),
            "labor_exponent": F.when(defined, F.expr("ly * kk - ky * kl") / rest),
        }
    )
    return sums.select(
        *keys,
        "capital_exponent",
        "labor_exponent",
        F.expr("capital_exponent + labor_exponent").alias("returns_to_scale"),
        F.expr("exp(my - capital_exponent * mk - labor_exponent * ml)").alias("scale"),
        F.when(F.col("y_varied"), F.expr("(capital_exponent * ky + labor_exponent * ly)") / F.col("yy")).alias("r_squared"),
        "n_obs",
    )


def common_estimates(df: DataFrame, keys: Sequence[str] = ("entity_id",), group: str = "scenario") -> DataFrame:
    """Per ``group``: one capital exponent for all its entities, each of which keeps a scale of its own.

    The pairs are those of :func:`production_estimates`, of entities with at least two.  Deviations from an
    entity's means carry no scale, so the sums of each entity, added up, give the fit.  ``r_squared`` is the
    share of product's variation within entities that it explains.  Both are NULL if the regressor is
    constant within every entity.
    """
    x, y = _log_pairs()
    used = F.when(y.isNotNull(), x)
    entities = df.groupBy(group, *keys).agg(
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("xx"),
        F.regr_sxy(y, x).alias("xy"),
        F.regr_syy(y, x).alias("yy"),
        (F.max(used) - F.min(used) > CONSTANT_WITHIN).alias("varies"),
    )
    sums = entities.where("n >= 2").groupBy(group).agg(
        *(F.sum(c).alias(c) for c in ("xx", "xy", "yy")), F.max("varies").alias("varies"), F.count("*").alias("n_entities"), F.sum("n").alias("n_obs")
    )
    alpha = F.when(F.col("varies"), F.expr("xy / xx"))
    explained = F.when(F.col("varies") & (F.col("yy") > 0), F.expr("xy * xy") / F.expr("xx * yy"))
    return sums.select(group, alpha.alias("alpha"), explained.alias("r_squared"), "n_entities", "n_obs")


def growth_accounting(df: DataFrame, keys: Sequence[str] = ("scenario", "entity_id"), period: str = "year") -> DataFrame:
    """Growth of product since the entity's preceding row, split into the parts due to capital, to labor and to neither.

    Growth is the difference of logs, NULL unless both values are positive, and isn't divided by the periods
    between the rows.  Capital counts with the entity's fitted ``alpha``, labor with 1 - alpha, and the
    residual is what they leave.  Each entity's earliest row has no growth and is left out.
    """
    series = ordered_window(keys, period)

    def growth(factor: str) -> Column:
        value = F.col(f"{factor}_norm")
        return log_value(value) - log_value(F.lag(value).over(series))

    fitted = fitted_parameters(df, keys).withColumns(
        {"previous_year": F.lag(period).over(series), "_row": F.row_number().over(series), **{f"_{f}": growth(f) for f in FACTORS}}
    )
    parts = fitted.where("_row > 1").select(
        *keys,
        period,
        "previous_year",
        F.col("_product").alias("product_growth"),
        F.expr("alpha * _capital").alias("capital_contribution"),
        F.expr("(1 - alpha) * _labor").alias("labor_contribution"),
    )
    return parts.withColumn("residual", F.expr("product_growth - capital_contribution - labor_contribution"))


def production_series(df: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """The model series: :func:`productivity_metrics` plus the fitted model's product.

    ``product_model`` = scale * capital_norm**alpha * labor_norm**(1 - alpha), with
    its three-row trend and gap, and ``product_model_error`` = product_model /
    product_norm - 1 (a fraction, positive when the model is too high).  End years
    are kept.  The fit is computed as a window over the entity, in the same stage as
    the trends.
    """
    alpha, scale = _fit(lambda aggregate: aggregate.over(entity_window(keys)))
    fitted = productivity_metrics(df, keys, period).withColumns({"_alpha": alpha, "_scale": scale})
    model = production_output("capital_norm", "labor_norm", F.col("_scale"), F.col("_alpha"), F.lit(1.0) - F.col("_alpha"))
    out = fitted.withColumn("product_model", model)
    out = out.withColumn("product_model_trend", moving_average("product_model", keys, period))
    out = out.withColumns(
        {
            "product_model_gap": F.col("product_model") - F.col("product_model_trend"),
            "product_model_error": relative_error("product_model", "product_norm"),
        }
    )
    passthrough = [c for c in df.columns if c not in (*keys, period, *METRIC_COLUMNS[:3])]
    return out.select(*passthrough, *keys, period, *MODEL_COLUMNS)


def scenario_estimates(
    specs,
    current: DataFrame,
    wide_sources: Mapping[str, DataFrame],
    keys: Sequence[str] = ("entity_id",),
    period: str = "year",
) -> DataFrame:
    """The fit for every scenario and entity in one job: ``(scenario, *keys, base_year, alpha, scale, n_obs)``.

    Each scenario's inputs are assembled as in :func:`assemble_inputs` and rebased at
    its own ``base_year``; ``scenario`` joins the entity keys.
    """
    norm = normalize_inputs(assemble_inputs(specs, current, wide_sources, keys, period), F.col("base_year"), ("scenario", *keys), period)
    est = production_estimates(norm, ("scenario", *keys, "base_year"))
    return est.select("scenario", *keys, "base_year", "alpha", "scale", "n_obs")


def scenario_series(
    specs,
    current: DataFrame,
    wide_sources: Mapping[str, DataFrame],
    keys: Sequence[str] = ("entity_id",),
    period: str = "year",
) -> DataFrame:
    """The model series for every scenario and entity: ``(scenario, *keys, period, ...)``."""
    norm = normalize_inputs(assemble_inputs(specs, current, wide_sources, keys, period), F.col("base_year"), ("scenario", *keys), period)
    return production_series(norm, ("scenario", *keys), period).drop("base_year")


def first_estimate(estimates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The first parameter row: the smallest keys, or any row of a single-series fit."""
    return (estimates.orderBy(*keys) if keys else estimates).limit(1)


def attach_estimates(df: DataFrame, estimates: DataFrame, keys: Sequence[str] = ("entity_id",)) -> DataFrame:
    """Each row of ``df`` with its entity's ``alpha`` and ``scale``; entities without estimates drop out."""
    return df.join(estimates.select(*keys, "alpha", "scale"), list(keys), "inner")
