"""Jobs that apply one operator or column function to the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.functions import numeric
from factorpanel.jobs import common
from factorpanel.operators import align, quality, regression, series
from factorpanel.plans import paper, reports
from factorpanel.sources.ingest import registry_unpivot as unpivot_registry
from factorpanel.sources.schemas import WIDE_TABLES

ENTITY = ("entity_id",)
OUTPUT = "manufacturing_output_index"


def _output_employment(spark: SparkSession, root: str) -> DataFrame:
    return align.align_series(common.clean(spark, root, "output_index"), common.clean(spark, root, "employment"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows of capital additions whose year is NULL."""
    return quality.check_not_null(common.table(spark, root, "capital_additions"), "year")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Entity-year keys of employment that occur more than once."""
    return quality.check_unique(common.table(spark, root, "employment"), ["entity_id", "year"])


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (series_code, entity_id, year) in the observation feed."""
    return quality.check_unique_combination(common.table(spark, root, "observations"), ["series_code", "entity_id", "year"])


def ols_slope(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope of output on employment per entity."""
    return regression.ols_slope(_output_employment(spark, root), OUTPUT, "employment_thousands", ENTITY)


def ols_intercept(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares intercept of output on employment per entity."""
    return regression.ols_intercept(_output_employment(spark, root), OUTPUT, "employment_thousands", ENTITY)


def select_long_series(spark: SparkSession, root: str) -> DataFrame:
    """Current observations of capital code HK1001, value renamed ``capital``."""
    return align.select_long_series(common.current_observations(spark, root, ["HK1001"]), "HK1001", "capital")


def select_wide_series(spark: SparkSession, root: str) -> DataFrame:
    """Employment as stored, renamed to the ``labor`` role."""
    return align.select_wide_series(common.table(spark, root, "employment"), "employment_thousands", "labor")


def stage_long_series(spark: SparkSession, root: str) -> DataFrame:
    """Canonical entity, year, series code and value view of the raw feed."""
    return align.stage_long_series(common.table(spark, root, "observations"))


def registry_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Every registered raw numeric column of the wide tables as one long table."""
    tables = {name: common.table(spark, root, name) for name in WIDE_TABLES}
    return unpivot_registry(tables, common.table(spark, root, "series_registry"))


def trim_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Clean output rows strictly between each entity's first and last year."""
    return series.trim_endpoints(common.clean(spark, root, "output_index"), ENTITY)


def align_series(spark: SparkSession, root: str) -> DataFrame:
    """Employment, capital additions and output joined on entity and year, as stored."""
    return align.align_series(
        align.select_wide_series(common.table(spark, root, "employment"), "employment_thousands", "labor"),
        align.select_wide_series(common.table(spark, root, "capital_additions"), "annual_increase_1880usd_musd", "capital"),
        align.select_wide_series(common.table(spark, root, "output_index"), OUTPUT, "product"),
    ).select("entity_id", "year", "labor", "capital", "product")


def join_on_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Employment and real wages left-joined to each entity's output timeline."""
    return align.join_on_timeline(
        common.clean(spark, root, "output_index"),
        common.clean(spark, root, "employment"),
        common.clean(spark, root, "wages").select("entity_id", "year", "real_wages_index"),
    ).select("entity_id", "year", OUTPUT, "employment_thousands", "real_wages_index")


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last non-NULL year of each entity's output series."""
    return series.period_bounds(common.table(spark, root, "output_index"), ENTITY)


def component_total(spark: SparkSession, root: str) -> DataFrame:
    """Buildings plus machinery value per stored row."""
    cc = common.table(spark, root, "capital_components")
    return cc.select("entity_id", "year", numeric.component_total("buildings_value_musd", "machinery_value_musd").alias("capital_total_musd"))


def ratio(spark: SparkSession, root: str) -> DataFrame:
    """Output per thousand workers."""
    return _output_employment(spark, root).select(
        "entity_id", "year", numeric.ratio(OUTPUT, "employment_thousands").alias("output_per_worker")
    )


def log_exp(spark: SparkSession, root: str) -> DataFrame:
    """Natural logarithm of output and its inverse."""
    out = common.table(spark, root, "output_index").withColumn("log_value", numeric.log_value(OUTPUT))
    return out.select("entity_id", "year", "log_value", numeric.exp_value("log_value").alias("exp_log_value"))


def production_output(spark: SparkSession, root: str) -> DataFrame:
    """1.01 * L**0.75 * C**0.25 from current capital (HK1002) and labor (HL1002) index series."""
    current = common.current_observations(spark, root, ["HK1002", "HL1002"])
    joined = align.align_series(
        align.select_long_series(current, "HK1002", "capital"), align.select_long_series(current, "HL1002", "labor")
    )
    q = numeric.production_output("labor", "capital", paper.CALIBRATION_SCALE, paper.LABOR_EXPONENT, paper.CAPITAL_EXPONENT)
    return joined.select("entity_id", "year", q.alias("product"))


def round_half_away(spark: SparkSession, root: str) -> DataFrame:
    """Relative price rounded to one decimal, ties away from zero."""
    prices = common.table(spark, root, "price_indexes")
    r = numeric.round_half_away(numeric.ratio("price_mfg_index", "price_all_commodities_index", 100.0), 1)
    return prices.select("entity_id", "year", r.alias("price_ratio_r1"))


def nearest_int(spark: SparkSession, root: str) -> DataFrame:
    """Cost index as the nearest integer, ties to even."""
    ca = common.table(spark, root, "capital_additions")
    return ca.select("entity_id", "year", numeric.nearest_int("cost_index_1880eq100").alias("cost_index_whole"))


def _printings(spark: SparkSession, root: str) -> DataFrame:
    wages = common.clean(spark, root, "wages").select("entity_id", "year", F.col("value_product_per_worker_index").alias("_wages_vp"))
    vp = common.clean(spark, root, "value_productivity")
    return align.align_series(wages, vp)


def relative_error(spark: SparkSession, root: str) -> DataFrame:
    """Wages printing of value product per worker relative to the productivity table, minus one."""
    return _printings(spark, root).select(
        "entity_id", "year", numeric.relative_error("_wages_vp", "value_product_per_worker_index").alias("printing_error")
    )


def shortfall_pct(spark: SparkSession, root: str) -> DataFrame:
    """Shortfall of the wages printing against the productivity table, in percent."""
    return _printings(spark, root).select(
        "entity_id", "year", numeric.shortfall_pct("_wages_vp", "value_product_per_worker_index").alias("printing_shortfall_pct")
    )


def deviation_pct(spark: SparkSession, root: str) -> DataFrame:
    """Deviation of goods prices from all-commodity prices, in percent."""
    prices = common.clean(spark, root, "price_indexes")
    return prices.select(
        "entity_id", "year", numeric.deviation_pct("price_mfg_index", "price_all_commodities_index").alias("price_deviation_pct")
    )


def share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Each year's employment as a share of the entity's total."""
    emp = common.clean(spark, root, "employment")
    return series.share_of_total(emp, "employment_thousands", "employment_share_pct", ENTITY).select(
        "entity_id", "year", "employment_share_pct"
    )


def cumulative_stock(spark: SparkSession, root: str) -> DataFrame:
    """Opening stock plus running real capital additions, over the rows as stored."""
    ca = common.table(spark, root, "capital_additions").select("entity_id", "year", "annual_increase_1880usd_musd")
    return series.cumulative_stock(
        ca, "annual_increase_1880usd_musd", "total_fixed_capital_1880_dollars", paper.OPENING_STOCK, ENTITY
    )


def index_to_first(spark: SparkSession, root: str) -> DataFrame:
    """Output as a whole index on the entity's earliest clean year."""
    out = common.clean(spark, root, "output_index")
    return series.index_to_first(out, OUTPUT, "output_index_first_100", ENTITY).select("entity_id", "year", "output_index_first_100")


def index_to_base(spark: SparkSession, root: str) -> DataFrame:
    """Output and employment rebased so that 1899 = 100."""
    joined = _output_employment(spark, root)
    rebased = series.index_to_base(joined, {OUTPUT: "product_norm", "employment_thousands": "labor_norm"}, common.BASE_YEAR, ENTITY)
    return rebased.select("entity_id", "year", "product_norm", "labor_norm")


def centered_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Three-row centred moving average of output per entity."""
    out = common.clean(spark, root, "output_index")
    return series.centered_moving_average(out, OUTPUT, "output_trend", ENTITY).select("entity_id", "year", "output_trend")


def trend_gap(spark: SparkSession, root: str) -> DataFrame:
    """Output minus its three-row centred moving average."""
    out = common.clean(spark, root, "output_index")
    return series.trend_gap(out, OUTPUT, "output_gap", ENTITY).select("entity_id", "year", "output_gap")


def series_coverage_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per stored series code: rows, year span and number of entities (counted exactly)."""
    return reports.series_coverage(common.table(spark, root, "observations"))
