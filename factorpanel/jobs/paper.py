"""Jobs of the index-number and comparison tables, per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorpanel.jobs import common
from factorpanel.plans import paper
from factorpanel.session import checkpoint_dir
from factorpanel.sources.ingest import publish_unchanged
from factorpanel.sources.tables import publish


def capital_components(spark: SparkSession, root: str) -> DataFrame:
    """Capital components as stored, with total capital = buildings + machinery."""
    return paper.capital_components(common.table(spark, root, "capital_components"))


def capital_goods_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each census year's share of specified capital goods in the entity's total."""
    return paper.capital_goods_shares(common.clean(spark, root, "capital_components"))


def fixed_capital_index(spark: SparkSession, root: str) -> DataFrame:
    """Fixed capital stock and its whole index with 1899 = 100."""
    return common.fixed_capital(spark, root)


def employment_index(spark: SparkSession, root: str) -> DataFrame:
    """Employment as a whole index on the entity's earliest year."""
    return common.employment(spark, root)


def factor_proportions(spark: SparkSession, root: str) -> DataFrame:
    """Labor relative to capital as a whole index, rounded twice."""
    return paper.factor_proportions(common.employment(spark, root), common.fixed_capital(spark, root))


def calibrated_output(spark: SparkSession, root: str) -> DataFrame:
    """Output from fixed exponents against recorded output, with the annals note."""
    return paper.calibrated_output(
        common.clean(spark, root, "business_annals"),
        common.employment(spark, root),
        common.fixed_capital(spark, root),
        common.clean(spark, root, "output_index"),
    )


def trend_deviations(spark: SparkSession, root: str) -> DataFrame:
    """Recorded and calculated output as deviations from their moving averages, end years dropped."""
    return paper.trend_deviations(common.employment(spark, root), common.fixed_capital(spark, root), common.clean(spark, root, "output_index"))


def alternative_exponents(spark: SparkSession, root: str) -> DataFrame:
    """Output with exponents 2/3 and 1/3 against recorded output."""
    return paper.alternative_exponents(common.employment(spark, root), common.fixed_capital(spark, root), common.clean(spark, root, "output_index"))


def value_product(spark: SparkSession, root: str) -> DataFrame:
    """Relative price and the value-of-product index on the rounded ratio."""
    return paper.value_product(common.clean(spark, root, "price_indexes"), common.clean(spark, root, "output_index"))


def wages_vs_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Real wages against value product per worker, with the business phase note."""
    return paper.wages_vs_productivity(common.clean(spark, root, "value_productivity"), common.clean(spark, root, "wages"))


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    labor = common.employment(spark, root)
    capital = common.fixed_capital(spark, root)
    output = common.clean(spark, root, "output_index")
    return {
        "capital_components": paper.capital_components(common.table(spark, root, "capital_components")),
        "capital_goods_shares": paper.capital_goods_shares(common.clean(spark, root, "capital_components")),
        "fixed_capital_index": capital,
        "employment_index": labor,
        "factor_proportions": paper.factor_proportions(labor, capital),
        "calibrated_output": paper.calibrated_output(common.clean(spark, root, "business_annals"), labor, capital, output),
        "trend_deviations": paper.trend_deviations(labor, capital, output),
        "alternative_exponents": paper.alternative_exponents(labor, capital, output),
        "value_product": paper.value_product(common.clean(spark, root, "price_indexes"), output),
        "wages_vs_productivity": paper.wages_vs_productivity(
            common.clean(spark, root, "value_productivity"), common.clean(spark, root, "wages")
        ),
    }


def phase_deviation_summary(spark: SparkSession, root: str) -> DataFrame:
    """How far product and wages stray in each phase of the business cycle."""
    return paper.phase_deviations(reproduction_mart(spark, root))


def reproduction_mart(spark: SparkSession, root: str) -> DataFrame:
    """All comparison measures per entity on the trend table's timeline."""
    t = _tables(spark, root)
    return paper.reproduction_mart(
        t["trend_deviations"],
        t["factor_proportions"],
        t["calibrated_output"],
        t["alternative_exponents"],
        t["value_product"],
        common.clean(spark, root, "value_productivity"),
        t["wages_vs_productivity"],
    )


def paper_tables_run(spark: SparkSession, root: str, database: str = "paper") -> DataFrame:
    """Store the ten index and comparison tables and the supporting inputs; return the mart.

    The two indexes are stored first and the tables that use them read the stored
    copies, and the cleaned output and productivity tables are checkpointed, so each
    is computed once.  The mart is built from the stored tables.  A rerun replaces
    every stored table.
    """
    stored: dict[str, DataFrame] = {}
    stored["fixed_capital_index"] = publish(common.fixed_capital(spark, root), f"{database}.fixed_capital_index", "table")
    stored["employment_index"] = publish(common.employment(spark, root), f"{database}.employment_index", "table")
    labor, capital = stored["employment_index"], stored["fixed_capital_index"]
    # cleaned inputs that several stored tables read are materialized once
    checkpoint_dir(spark)
    output = common.clean(spark, root, "output_index").checkpoint(eager=True)
    productivity = common.clean(spark, root, "value_productivity").checkpoint(eager=True)
    derived = {
        "capital_components": paper.capital_components(common.table(spark, root, "capital_components")),
        "capital_goods_shares": paper.capital_goods_shares(common.clean(spark, root, "capital_components")),
        "factor_proportions": paper.factor_proportions(labor, capital),
        "calibrated_output": paper.calibrated_output(common.clean(spark, root, "business_annals"), labor, capital, output),
        "trend_deviations": paper.trend_deviations(labor, capital, output),
        "alternative_exponents": paper.alternative_exponents(labor, capital, output),
        "value_product": paper.value_product(common.clean(spark, root, "price_indexes"), output),
        "wages_vs_productivity": paper.wages_vs_productivity(productivity, common.clean(spark, root, "wages")),
    }
    for name, df in derived.items():
        stored[name] = publish(df, f"{database}.{name}", "table")
    publish_unchanged(
        {
            "capital_components": common.table(spark, root, "capital_components"),
            "value_productivity": common.table(spark, root, "value_productivity"),
        }
    )
    return paper.reproduction_mart(
        stored["trend_deviations"],
        stored["factor_proportions"],
        stored["calibrated_output"],
        stored["alternative_exponents"],
        stored["value_product"],
        productivity,
        stored["wages_vs_productivity"],
    )
