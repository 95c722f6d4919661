"""Jobs of the production model: inputs, rebasing, fit, model series and scenario runs.

Each job takes ``(spark, root)``, where ``root`` holds the input tables, and returns
a DataFrame.  Jobs that store results write them under the session's warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.jobs import common
from factorpanel.operators import align, quality
from factorpanel.operators.revisions import vintage_versions
from factorpanel.plans import panel as order_panel
from factorpanel.plans import production as model
from factorpanel.plans import refresh, reports
from factorpanel.session import checkpoint_dir, stored_location
from factorpanel.sources.tables import publish

ENTITY = ("entity_id",)
SCENARIO_ENTITY = ("scenario", "entity_id")
SERIES_COLUMNS = ["entity_id", "year", *model.MODEL_COLUMNS]


def _hist_levels(spark: SparkSession, root: str) -> DataFrame:
    specs = common.HIST_LEVELS
    current = common.current_observations(spark, root, model.long_codes(specs))
    return model.assemble_inputs(specs, current, {}).drop("scenario", "base_year")


def assemble_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Capital, labor and product of the historical-levels scenario, one row per entity and year."""
    return _hist_levels(spark, root).select("entity_id", "year", "capital", "labor", "product")


def normalize_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The historical-levels inputs rebased so that 1899 = 100."""
    return model.normalize_inputs(_hist_levels(spark, root), common.BASE_YEAR, ENTITY)


def productivity_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rebased inputs with factor ratios and the product trend and gap."""
    return model.productivity_metrics(normalize_inputs(spark, root), ENTITY)


def production_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Capital exponent, scale and number of pairs of each entity's fit."""
    return model.production_estimates(normalize_inputs(spark, root), ENTITY)


def production_series(spark: SparkSession, root: str) -> DataFrame:
    """The model series per entity and year (flagship)."""
    return model.production_series(normalize_inputs(spark, root), ENTITY)


def sort_by_period(spark: SparkSession, root: str) -> DataFrame:
    """The model series in order of entity and year, as reports read it."""
    return align.sort_by_period(production_series(spark, root), ENTITY)


def first_estimate(spark: SparkSession, root: str) -> DataFrame:
    """The fit of the first entity, which a report of a single economy takes as its parameters."""
    return model.first_estimate(production_estimates(spark, root), ENTITY)


def attach_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Each rebased row with its entity's alpha and scale."""
    return model.fitted_parameters(normalize_inputs(spark, root), ENTITY).select(
        "entity_id", "year", "capital_norm", "labor_norm", "product_norm", "alpha", "scale"
    )


def base_period_values(spark: SparkSession, root: str) -> DataFrame:
    """Capital, labor and product of each entity in 1899."""
    return align.base_period_values(_hist_levels(spark, root), model.FACTORS, common.BASE_YEAR, ENTITY)


def _scenario_inputs(spark: SparkSession, root: str, only=None):
    specs = common.scenario_specs(spark, root, only)
    return specs, common.scenario_observations(spark, root, specs), common.wide_sources(spark, root)


def scenario_estimates(spark: SparkSession, root: str) -> DataFrame:
    """The fit for every scenario and entity in one job."""
    return model.scenario_estimates(*_scenario_inputs(spark, root), ENTITY)


def _scenario_norms(spark: SparkSession, root: str) -> DataFrame:
    inputs = model.assemble_inputs(*_scenario_inputs(spark, root), ENTITY)
    return model.normalize_inputs(inputs, F.col("base_year"), SCENARIO_ENTITY).drop("base_year")


def _scenario_series(spark: SparkSession, root: str, only=None) -> DataFrame:
    return model.scenario_series(*_scenario_inputs(spark, root, only), ENTITY)


def model_series_run(spark: SparkSession, root: str, database: str = "model") -> DataFrame:
    """Whole model run: store ``<database>.series`` and ``<database>.estimates`` for all scenarios.

    The series table is written first; the estimates are fitted from the stored
    series (it carries the rebased inputs), so the inputs are assembled once.
    """
    series = publish(_scenario_series(spark, root), f"{database}.series", "table")
    estimates = model.production_estimates(series, SCENARIO_ENTITY)
    publish(estimates, f"{database}.estimates", "table")
    return series.select("scenario", *SERIES_COLUMNS)


def model_refresh_run(spark: SparkSession, root: str, since: str = "2026-01-01") -> DataFrame:
    """Build the model on rows published before ``since``, refresh it with the later ones, and report the moved fits.

    The refreshed tables can be read as ``refreshed_estimates`` and ``refreshed_series``.  To keep one model
    over many batches, call :func:`factorpanel.plans.refresh.refresh_model` with a lasting location.
    """
    feed = common.table(spark, root, "observations")
    location = stored_location(spark, "model_refresh", uuid.uuid4().hex)
    later = F.col("revised_at") >= F.lit(since).cast("timestamp_ntz")
    refresh.refresh_model(feed.where(~later), location, common.HIST_LEVELS, common.BASE_YEAR)
    report = refresh.refresh_model(feed.where(later), location, common.HIST_LEVELS, common.BASE_YEAR)
    for part in ("estimates", "series"):
        publish(refresh.read_model(spark, location, part), f"refreshed_{part}")
    return report


#: Years at whose start the data are looked at again.
VINTAGES = tuple(range(1920, 2021, 10))


def vintage_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's fit on the data as published at the start of each decade from 1920 to 2020."""
    feed = common.table(spark, root, "observations").where(F.col("series_code").isin(model.long_codes(common.HIST_LEVELS)))
    keys = ("vintage", *ENTITY)
    inputs = model.assemble_inputs(common.HIST_LEVELS, vintage_versions(feed, VINTAGES), {}, keys)
    return model.production_estimates(model.normalize_inputs(inputs, common.BASE_YEAR, keys), keys)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Each year's product as the fit of at least ten earlier years predicts it."""
    return model.forecast_backtest(normalize_inputs(spark, root), least=10, keys=ENTITY)


def unrestricted_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Capital and labor exponents fitted freely per entity, and their sum."""
    return model.unrestricted_estimates(normalize_inputs(spark, root), ENTITY)


def panel_common_estimates(spark: SparkSession, root: str) -> DataFrame:
    """One capital exponent for all entities of each scenario, which keep scales of their own."""
    return model.common_estimates(_scenario_norms(spark, root), ENTITY)


def growth_accounting_run(spark: SparkSession, root: str) -> DataFrame:
    """Growth of product split into the parts of capital, of labor and of neither; stored as ``model.growth``."""
    return publish(model.growth_accounting(_scenario_norms(spark, root), SCENARIO_ENTITY), "model.growth", "table")


def supplier_nation_production_series(spark: SparkSession, root: str) -> DataFrame:
    """Nation-by-year factor panel from order lines, fitted per supplier nation with base year 1995."""
    panel = order_panel.supplier_nation_panel(common.table(spark, root, "lineitem"), common.table(spark, root, "supplier"))
    norm = model.normalize_inputs(panel, 1995, ("entity",))
    return model.production_series(norm, ("entity",)).select("entity", "year", *model.MODEL_COLUMNS)


def part_production_series(spark: SparkSession, root: str) -> DataFrame:
    """Part-by-year factor panel from order lines, fitted per part with base year 1995.

    The same model as the supplier-nation panel over one entity per part, so the
    windows and the fit run over many small entities.
    """
    panel = order_panel.part_panel(common.table(spark, root, "lineitem"))
    norm = model.normalize_inputs(panel, 1995, ("entity",))
    return model.production_series(norm, ("entity",)).select("entity", "year", *model.MODEL_COLUMNS)


def alpha_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles and median of alpha across entities, per scenario."""
    return reports.alpha_quantiles(scenario_estimates(spark, root), ("scenario",))


def scenario_fit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario: how many entities fit, and how many capital exponents lie in [0, 1]."""
    return reports.scenario_fit_summary(scenario_estimates(spark, root), ("scenario",))


def model_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, how far the fitted model strays from actual product."""
    return reports.model_error_summary(production_series(spark, root), ENTITY)


def labor_productivity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Average product of labor implied by each entity's fit on the ratio grid."""
    return reports.labor_productivity_curve(production_estimates(spark, root), ENTITY)


def capital_productivity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Average product of capital implied by each entity's fit on the ratio grid."""
    return reports.capital_productivity_curve(production_estimates(spark, root), ENTITY)


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Long table behind the four line charts of the model series."""
    return reports.chart_series(production_series(spark, root), ENTITY)


def productivity_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Labor productivity and capital turnover against L/C."""
    return reports.productivity_scatter(production_series(spark, root), ENTITY)


def audit_contract(spark: SparkSession, root: str) -> DataFrame:
    """Required columns of the model series with row and NULL counts; fails naming missing ones."""
    return quality.audit_contract(production_series(spark, root), SERIES_COLUMNS)


def report_datasets_run(spark: SparkSession, root: str, database: str = "reports", scenario: str = "paper_baseline") -> DataFrame:
    """Chart datasets of one scenario: check the series, store curves and scatter, return chart lines.

    The series is checkpointed once and feeds the fit, the scatter and the chart
    lines, instead of being recomputed for each.
    """
    series = _scenario_series(spark, root, [scenario]).drop("scenario")
    quality.require_columns(series, SERIES_COLUMNS)
    checkpoint_dir(spark)
    series = series.checkpoint(eager=True)
    estimates = model.production_estimates(series, ENTITY)
    publish(reports.labor_productivity_curve(estimates, ENTITY), f"{database}.labor_productivity_curve", "table")
    publish(reports.capital_productivity_curve(estimates, ENTITY), f"{database}.capital_productivity_curve", "table")
    publish(reports.productivity_scatter(series, ENTITY), f"{database}.productivity_scatter", "table")
    return reports.chart_series(series, ENTITY)
