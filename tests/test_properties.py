"""Properties of the model and edge cases of the operators, on small frames built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from factorpanel.jobs import common
from factorpanel.jobs import model as model_jobs
from factorpanel.operators import align, clean, quality, series
from factorpanel.plans import paper, production

SCHEMA = "entity string, year int, capital double, labor double, product double"
# made-up factor series for the test
ROWS = [
    ("A", 1899, 100.0, 100.0, 100.0), ("A", 1900, 130.0, 104.0, 112.0), ("A", 1901, 150.0, 110.0, 120.0),
    ("A", 1902, 170.0, 118.0, 133.0), ("A", 1903, 160.0, 121.0, 128.0),
    ("B", 1898, 40.0, 50.0, 20.0), ("B", 1899, 44.0, 52.0, 21.0), ("B", 1900, 47.0, 55.0, 23.0),
    ("B", 1901, 53.0, 54.0, 26.0), ("B", 1902, 55.0, 58.0, 25.0),
]


def _fit(df, keys=("entity",)):
    norm = production.normalize_inputs(df, 1899, keys)
    return {r["entity"]: r for r in production.production_estimates(norm, keys).collect()}


def _series(df, keys=("entity",)):
    norm = production.normalize_inputs(df, 1899, keys)
    return {(r["entity"], r["year"]): r for r in production.production_series(norm, keys).collect()}


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_row_order_and_partitioning_do_not_matter(panel):
    a = _series(panel)
    b = _series(panel.repartition(7, "year").orderBy(F.desc("year")))
    assert a.keys() == b.keys()
    for k in a:
        for c in production.MODEL_COLUMNS:
            assert a[k][c] == pytest.approx(b[k][c], rel=1e-12, abs=1e-12)


def test_scaling_an_input_leaves_the_model_unchanged(panel):
    scaled = panel.withColumn("capital", F.col("capital") * 7.5).withColumn("product", F.col("product") * 0.3)
    a, b = _series(panel), _series(scaled)
    for k in a:
        for c in production.MODEL_COLUMNS:
            assert a[k][c] == pytest.approx(b[k][c], rel=1e-9, abs=1e-9)


def test_log_residuals_sum_to_zero(panel):
    norm = production.normalize_inputs(panel, 1899, ("entity",))
    est = production.production_estimates(norm, ("entity",))
    x = F.ln(F.col("capital_norm") / F.col("labor_norm"))
    y = F.ln(F.col("product_norm") / F.col("labor_norm"))
    resid = norm.join(est, "entity").select("entity", (y - F.log(F.col("scale")) - F.col("alpha") * x).alias("r"))
    for r in resid.groupBy("entity").agg(F.sum("r").alias("s")).collect():
        assert abs(r["s"]) < 1e-9


def test_keyed_run_equals_separate_runs(panel):
    together = _fit(panel)
    for entity in ("A", "B"):
        alone = _fit(panel.where(F.col("entity") == entity))
        assert alone[entity]["alpha"] == pytest.approx(together[entity]["alpha"], rel=1e-12)
        assert alone[entity]["scale"] == pytest.approx(together[entity]["scale"], rel=1e-12)


def test_entity_without_base_row_is_absent(spark, panel):
    extra = spark.createDataFrame([("C", 1900, 1.0, 1.0, 1.0), ("C", 1901, 2.0, 2.0, 2.0)], SCHEMA)
    fit_with, fit_without = _fit(panel.unionByName(extra)), _fit(panel)
    assert "C" not in fit_with
    assert fit_with["A"]["alpha"] == pytest.approx(fit_without["A"]["alpha"], rel=1e-12)


def test_null_or_zero_base_value_gives_null_index(spark):
    df = spark.createDataFrame([("A", 1899, 0.0, None, 5.0), ("A", 1900, 2.0, 3.0, 6.0)], SCHEMA)
    rows = production.normalize_inputs(df, 1899, ("entity",)).collect()
    assert len(rows) == 2
    assert all(r["capital_norm"] is None and r["labor_norm"] is None for r in rows)
    assert sorted(r["product_norm"] for r in rows) == [100.0, 120.0]


def test_non_positive_product_leaves_the_fit_but_stays(spark, panel):
    bad = panel.withColumn("product", F.when((F.col("entity") == "A") & (F.col("year") == 1902), -5.0).otherwise(F.col("product")))
    est = _fit(bad)
    assert est["A"]["n_obs"] == 4 and est["B"]["n_obs"] == 5
    assert ("A", 1902) in _series(bad)


def test_one_row_series_has_no_fit(spark):
    df = spark.createDataFrame([("A", 1899, 1.0, 1.0, 1.0)], SCHEMA)
    est = _fit(df)
    assert est["A"]["alpha"] is None and est["A"]["scale"] is None and est["A"]["n_obs"] == 1


def test_employment_starting_before_base_is_indexed_on_first_year(spark):
    df = spark.createDataFrame([(1, 1898, 50.0), (1, 1899, 55.0)], "entity_id bigint, year int, employment_thousands double")
    rows = {r["year"]: r["employment_index_1899_100"] for r in paper.employment_index(df).collect()}
    assert rows == {1898: 100, 1899: 110}


def test_short_series_give_empty_trend_tables(spark):
    emp = spark.createDataFrame([(1, 1899, 10.0), (1, 1900, 11.0)], "entity_id bigint, year int, employment_thousands double")
    add = spark.createDataFrame(
        [(1, 1899, None, None, 1.0), (1, 1900, None, None, 2.0)],
        "entity_id bigint, year int, annual_increase_cost_price_musd double, cost_index_1880eq100 double, annual_increase_1880usd_musd double",
    )
    out = spark.createDataFrame([(1, 1899, 100.0), (1, 1900, 101.0)], "entity_id bigint, year int, manufacturing_output_index double")
    td = paper.trend_deviations(paper.employment_index(emp), paper.fixed_capital_index(add), out)
    assert td.count() == 0


def test_duplicated_and_null_years(spark):
    df = spark.createDataFrame(
        [(1, 1900, 1.0), (1, 1900, 1.0), (1, 1901, 2.0), (1, 1901, 3.0), (1, None, 4.0), (1, 1902, None)],
        "entity_id bigint, year int, annual_increase_1880usd_musd double",
    )
    dup = {r["year"]: r["n"] for r in quality.check_unique(df, ["entity_id", "year"]).collect()}
    assert dup == {1900: 2, 1901: 2}
    assert quality.check_not_null(df, "year").count() == 1
    totals = series.cumulative_stock(df, "annual_increase_1880usd_musd", "t", 0.0, ("entity_id",)).collect()
    by_year = {}
    for r in totals:
        by_year.setdefault(r["year"], set()).add(r["t"])
    assert by_year[1900] == {2.0} and by_year[1901] == {7.0} and by_year[1902] == {7.0} and by_year[None] == {11.0}
    cleaned = {r["year"]: r["annual_increase_1880usd_musd"] for r in clean.clean_rows(df).collect()}
    assert cleaned == {1900: 1.0, 1902: None}
    joined = align.align_series(df, df.select("entity_id", "year"))
    assert joined.where(F.col("year").isNull()).count() == 0


def test_unknown_code_gives_no_rows(spark, sf0001):
    specs = production.scenario_spec_rows(
        "unknown",
        1899,
        {f: {"layout": "long", "source": "hist", "series_code": code} for f, code in zip(production.FACTORS, ["HK1001", "HL1001", "NO_SUCH"])},
    )
    current = common.current_observations(spark, sf0001, production.long_codes(specs))
    assert production.assemble_inputs(specs, current, {}).count() == 0


def test_curves_follow_the_fit(spark, sf0001):
    est = {r["entity_id"]: r for r in model_jobs.production_estimates(spark, sf0001).collect()}
    for r in model_jobs.labor_productivity_curve(spark, sf0001).where(F.col("i").isin(0, 159)).collect():
        e = est[r["entity_id"]]
        assert r["x"] == pytest.approx(0.2 + 0.005 * r["i"], abs=1e-15)
        if e["alpha"] is None:
            assert r["labor_productivity"] is None
        else:
            assert r["labor_productivity"] == pytest.approx(e["scale"] * math.pow(r["x"], -e["alpha"]), rel=1e-12)


def test_empty_specification_and_registry_give_empty_results(spark, sf0001):
    from factorpanel.sources.ingest import registry_unpivot
    from factorpanel.sources.tables import read_table

    current = common.current_observations(spark, sf0001, [])
    out = production.assemble_inputs([], current, {})
    assert out.count() == 0 and out.columns == ["scenario", "base_year", "entity_id", "year", *production.FACTORS]
    registry = read_table(spark, sf0001, "series_registry").limit(0)
    unpivoted = registry_unpivot({"employment": read_table(spark, sf0001, "employment")}, registry)
    assert unpivoted.count() == 0 and unpivoted.columns[-2:] == ["raw", "description"]
