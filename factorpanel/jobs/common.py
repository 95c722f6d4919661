"""Inputs shared by the jobs: reads, cleaned tables, current observations, derived indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.operators.clean import clean_rows
from factorpanel.operators.revisions import latest_versions
from factorpanel.plans import paper
from factorpanel.plans.production import SPEC_COLUMNS, scenario_spec_rows
from factorpanel.sources.schemas import SCENARIOS, WIDE_TABLES
from factorpanel.sources.tables import read_table

# The historical-levels scenario: capital, labor and product from the hist feed.
HIST_LEVELS = scenario_spec_rows(
    "hist_levels",
    1899,
    {
        "capital": {"layout": "long", "source": "hist", "series_code": "HK1001"},
        "labor": {"layout": "long", "source": "hist", "series_code": "HL1001"},
        "product": {"layout": "long", "source": "hist", "series_code": "HP1001"},
    },
)
BASE_YEAR = 1899


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def clean(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Cleaned rows of a wide table: no NULL years, exact repeats once, disagreeing keys dropped."""
    return clean_rows(read_table(spark, root, name))


def current_observations(spark: SparkSession, root: str, codes: Sequence[str] | None = None) -> DataFrame:
    """Latest version of every observation, optionally only for ``codes`` (pushed to the scan)."""
    obs = read_table(spark, root, "observations")
    if codes is not None:
        obs = obs.where(F.col("series_code").isin(sorted(set(codes))))
    return latest_versions(obs)


def fixed_capital(spark: SparkSession, root: str) -> DataFrame:
    return paper.fixed_capital_index(clean(spark, root, "capital_additions"))


def employment(spark: SparkSession, root: str) -> DataFrame:
    return paper.employment_index(clean(spark, root, "employment"))


def wide_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Tables a wide scenario factor may name: the two derived indexes and the cleaned wide tables."""
    sources = {name: clean(spark, root, name) for name in WIDE_TABLES}
    sources["fixed_capital_index"] = fixed_capital(spark, root)
    sources["employment_index"] = employment(spark, root)
    return sources


def spec_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A scenario specification table from rows in :data:`SPEC_COLUMNS` order."""
    return spark.createDataFrame(rows, SCENARIOS).select(*SPEC_COLUMNS)


def scenario_specs(spark: SparkSession, root: str, only: Sequence[str] | None = None) -> DataFrame:
    """Rows of the scenarios table, optionally only those of the scenarios ``only``."""
    specs = read_table(spark, root, "scenarios")
    return specs if only is None else specs.where(F.col("scenario").isin(list(only)))


def scenario_observations(spark: SparkSession, root: str, specs: DataFrame) -> DataFrame:
    """Latest version of every observation that a long factor of ``specs`` reads."""
    codes = specs.where("layout = 'long'").select("series_code")
    return latest_versions(read_table(spark, root, "observations").join(codes, "series_code", "left_semi"))
