"""Index-number and comparison tables of the 1928 production study, per entity.

Here C and L are the *already rounded* whole indexes of fixed capital and
employment, and P is the output index.  These tables use fixed coefficients, not the
fitted ones:

* Q  = 1.01 * L**0.75 * C**0.25
* Q2 = 1.01 * L**(2/3) * C**(1/3)

Inputs are the cleaned tables (:func:`factorpanel.operators.clean.clean_rows`).
Every table is keyed by ``[*keys, period]``; all joins are equi-joins on that key
and all windows are partitioned by ``keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.functions.numeric import (
    component_total,
    deviation_pct,
    nearest_int,
    production_output,
    ratio,
    round_half_away,
    shortfall_pct,
    whole_half_away,
)
from factorpanel.operators.align import align_series, join_on_timeline
from factorpanel.operators.series import (
    cumulative_stock,
    index_to_base,
    index_to_first,
    moving_average,
    share_of_total,
    trim_endpoints,
)

# Fixed coefficients of the calibrated output tables.
CALIBRATION_SCALE = 1.01
LABOR_EXPONENT = 0.75
CAPITAL_EXPONENT = 0.25
ALT_LABOR_EXPONENT = 2.0 / 3.0
ALT_CAPITAL_EXPONENT = 1.0 / 3.0
# Opening fixed capital stock (millions of 1880 dollars) and the index base year.
OPENING_STOCK = 4062.0
BASE_YEAR = 1899

CAPITAL_INDEX = "capital_index_1899_100"
EMPLOYMENT_INDEX = "employment_index_1899_100"
OUTPUT = "manufacturing_output_index"


def _on(keys: Sequence[str], period: str) -> list[str]:
    return [*keys, period]


CAPITAL_COMPONENT_COLUMNS = [
    "buildings_value_musd",
    "buildings_pct_total_capital",
    "machinery_value_musd",
    "machinery_pct_total_capital",
    "specified_capital_goods_value_musd",
]


def capital_components(df: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """The five input measures plus ``capital_total_musd`` = buildings value + machinery value.

    Rows are passed through as stored; the share columns are not checked.
    """
    return df.select(
        *_on(keys, period),
        *CAPITAL_COMPONENT_COLUMNS,
        component_total("buildings_value_musd", "machinery_value_musd").alias("capital_total_musd"),
    )


def capital_goods_shares(df: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """Each period's share of specified capital goods in the entity's total over all its periods."""
    v = "specified_capital_goods_value_musd"
    out = share_of_total(df.select(*_on(keys, period), v), v, "specified_capital_goods_pct", keys)
    return out.select(*_on(keys, period), v, "specified_capital_goods_pct")


def fixed_capital_index(
    df: DataFrame,
    opening: float = OPENING_STOCK,
    base: int = BASE_YEAR,
    keys: Sequence[str] = ("entity_id",),
    period: str = "year",
) -> DataFrame:
    """Capital stock = opening + running real additions, and its whole index with ``base`` = 100.

    No deflation: the additions are already in constant dollars.  Entities without a
    ``base`` row are dropped.
    """
    stock = cumulative_stock(df, "annual_increase_1880usd_musd", "total_fixed_capital_1880_dollars", opening, keys, period)
    indexed = index_to_base(stock, {"total_fixed_capital_1880_dollars": CAPITAL_INDEX}, base, keys, period, whole=True)
    return indexed.select(
        *_on(keys, period),
        "annual_increase_cost_price_musd",
        "cost_index_1880eq100",
        "annual_increase_1880usd_musd",
        "total_fixed_capital_1880_dollars",
        CAPITAL_INDEX,
    )


def employment_index(df: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """Employment as a whole index on the entity's earliest period (named for 1899, based on the first row)."""
    out = index_to_first(df, "employment_thousands", EMPLOYMENT_INDEX, keys, period)
    return out.select(*_on(keys, period), "employment_thousands", EMPLOYMENT_INDEX)


def factor_proportions(labor: DataFrame, capital: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """``labor_to_capital_index_1899_100`` = whole(r1(100 * L / C)): rounded twice, one decimal first."""
    joined = align_series(
        labor.select(*_on(keys, period), EMPLOYMENT_INDEX), capital.select(*_on(keys, period), CAPITAL_INDEX), keys=keys, period=period
    )
    value = nearest_int(round_half_away(ratio(EMPLOYMENT_INDEX, CAPITAL_INDEX, 100.0), 1))
    return joined.select(*_on(keys, period), value.alias("labor_to_capital_index_1899_100"))


def _q(first_exp: float, second_exp: float):
    return production_output(EMPLOYMENT_INDEX, CAPITAL_INDEX, CALIBRATION_SCALE, first_exp, second_exp)


def _factors(labor: DataFrame, capital: DataFrame, output: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    return align_series(
        labor.select(*_on(keys, period), EMPLOYMENT_INDEX),
        capital.select(*_on(keys, period), CAPITAL_INDEX),
        output.select(*_on(keys, period), OUTPUT),
        keys=keys,
        period=period,
    )


def calibrated_output(
    annals: DataFrame,
    labor: DataFrame,
    capital: DataFrame,
    output: DataFrame,
    keys: Sequence[str] = ("entity_id",),
    period: str = "year",
) -> DataFrame:
    """Q against recorded output for the years with an annals note.

    ``product_calculated`` = whole(Q); ``product_pct_deviation`` = r1(100 * (1 - Q / P))
    on the unrounded Q, positive when Q is too low.
    """
    joined = align_series(annals.select(*_on(keys, period), "business_annals_note"), _factors(labor, capital, output, keys, period), keys=keys, period=period)
    q = _q(LABOR_EXPONENT, CAPITAL_EXPONENT)
    return joined.select(
        *_on(keys, period),
        nearest_int(q).alias("product_calculated"),
        F.col(OUTPUT).alias("product_recorded"),
        shortfall_pct(q, OUTPUT).alias("product_pct_deviation"),
        "business_annals_note",
    )


def trend_deviations(
    labor: DataFrame, capital: DataFrame, output: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year"
) -> DataFrame:
    """Recorded P and unrounded Q as r1 deviations from their three-row moving averages.

    The trends use every joined row; each entity's first and last joined period are
    then dropped.
    """
    joined = _factors(labor, capital, output, keys, period).withColumn("_q", _q(LABOR_EXPONENT, CAPITAL_EXPONENT))
    dev = joined.select(
        *_on(keys, period),
        round_half_away(F.col(OUTPUT) - moving_average(OUTPUT, keys, period), 1).alias("recorded_product_deviation_from_trend"),
        round_half_away(F.col("_q") - moving_average("_q", keys, period), 1).alias("calculated_product_deviation_from_trend"),
    )
    return trim_endpoints(dev, keys, period)


def alternative_exponents(
    labor: DataFrame, capital: DataFrame, output: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year"
) -> DataFrame:
    """Q2 (exponents 2/3 and 1/3) against recorded output; the index is whole(r1(Q2))."""
    q2 = _q(ALT_LABOR_EXPONENT, ALT_CAPITAL_EXPONENT)
    return _factors(labor, capital, output, keys, period).select(
        *_on(keys, period),
        F.col(OUTPUT).alias("recorded_product_index"),
        nearest_int(round_half_away(q2, 1)).alias("calculated_product_index"),
        shortfall_pct(q2, OUTPUT).alias("calculated_vs_recorded_product_deviation_pct"),
    )


def value_product(prices: DataFrame, output: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year") -> DataFrame:
    """Relative price R = r0(100 * mfg / all) and the value index r0(P * R / 100) on the rounded R."""
    joined = align_series(
        prices.select(*_on(keys, period), "price_mfg_index", "price_all_commodities_index"),
        output.select(*_on(keys, period), OUTPUT),
        keys=keys,
        period=period,
    )
    r = whole_half_away(ratio("price_mfg_index", "price_all_commodities_index", 100.0))
    with_r = joined.withColumn("price_ratio_mfg_to_all_index", r)
    value = whole_half_away((F.col(OUTPUT) * F.col("price_ratio_mfg_to_all_index")) / F.lit(100.0))
    return with_r.select(
        *_on(keys, period),
        "price_mfg_index",
        "price_all_commodities_index",
        "price_ratio_mfg_to_all_index",
        value.alias("value_product_total_index"),
    )


def wages_vs_productivity(
    productivity: DataFrame, wages: DataFrame, keys: Sequence[str] = ("entity_id",), period: str = "year"
) -> DataFrame:
    """Real wages against value product per worker (from the productivity table, not the wages copy)."""
    joined = align_series(
        productivity.select(*_on(keys, period), "value_product_per_worker_index"),
        wages.select(*_on(keys, period), "real_wages_index", "business_annals_note"),
        keys=keys,
        period=period,
    )
    return joined.select(
        *_on(keys, period),
        "value_product_per_worker_index",
        "real_wages_index",
        deviation_pct("real_wages_index", "value_product_per_worker_index").alias("real_wages_deviation_from_productivity_pct"),
        "business_annals_note",
    )


MART_COLUMNS = [
    "labor_to_capital_index_1899_100",
    "product_recorded",
    "product_calculated",
    "product_pct_deviation",
    "recorded_product_deviation_from_trend",
    "calculated_product_deviation_from_trend",
    "recorded_product_index",
    "calculated_product_index",
    "calculated_vs_recorded_product_deviation_pct",
    "value_product_total_index",
    "value_product_per_worker_index",
    "value_product_per_worker_index_1",
    "real_wages_index",
    "real_wages_deviation_from_productivity_pct",
    "business_annals_note",
]


def reproduction_mart(
    trends: DataFrame,
    proportions: DataFrame,
    calibrated: DataFrame,
    alternative: DataFrame,
    values: DataFrame,
    productivity: DataFrame,
    wages_cmp: DataFrame,
    keys: Sequence[str] = ("entity_id",),
    period: str = "year",
) -> DataFrame:
    """All comparison measures on the trend table's timeline, NULL where a table lacks the period.

    ``value_product_per_worker_index`` comes from the productivity table and
    ``value_product_per_worker_index_1`` from the wages comparison, so the second is
    NULL in years without a wages row.
    """
    on = _on(keys, period)
    out = join_on_timeline(
        trends.select(*on, "recorded_product_deviation_from_trend", "calculated_product_deviation_from_trend"),
        proportions.select(*on, "labor_to_capital_index_1899_100"),
        calibrated.select(*on, "product_recorded", "product_calculated", "product_pct_deviation"),
        alternative.select(*on, "recorded_product_index", "calculated_product_index", "calculated_vs_recorded_product_deviation_pct"),
        values.select(*on, "value_product_total_index"),
        productivity.select(*on, "value_product_per_worker_index"),
        wages_cmp.select(
            *on,
            F.col("value_product_per_worker_index").alias("value_product_per_worker_index_1"),
            "real_wages_index",
            "real_wages_deviation_from_productivity_pct",
            "business_annals_note",
        ),
        keys=keys,
        period=period,
    )
    return out.select(*on, *MART_COLUMNS)


#: Means of a phase, by the column of the mart that they are taken over.
PHASE_MEANS = {
    "product_pct_deviation": "mean_product_pct_deviation",
    "recorded_product_deviation_from_trend": "mean_recorded_trend_deviation",
    "calculated_product_deviation_from_trend": "mean_calculated_trend_deviation",
    "real_wages_deviation_from_productivity_pct": "mean_wages_deviation_pct",
}


def phase_deviations(mart: DataFrame) -> DataFrame:
    """Rows and mean deviations of each business phase: the note in lower case, without white space around it.

    Rows without a note, or with a blank one, form the phase NULL.
    """
    phase = F.lower(F.regexp_replace("business_annals_note", r"(?U)^\s+|\s+$", ""))
    phases = mart.groupBy(F.when(phase != "", phase).alias("phase"))
    return phases.agg(F.count(F.lit(1)).alias("n_rows"), *(F.avg(c).alias(name) for c, name in PHASE_MEANS.items()))
