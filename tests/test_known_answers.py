"""Known answers: a six-year worked example of the index tables and an exact-fit panel."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from factorpanel.operators.clean import clean_rows
from factorpanel.plans import paper, production

# Made-up figures for the test: a six-year example whose index tables are worked out by hand.
# year, real additions, employment, output index, mfg price, all prices, value per worker, real wages
WORKED = [
    (1899, 438.0, 4000.0, 100.0, 100.0, 100.0, 100.0, 100.0),
    (1900, 315.0, 4180.0, 102.0, 105.0, 120.0, 96.0, 98.0),
    (1901, 360.0, 4400.0, 113.0, 99.0, 110.0, 102.0, 101.0),
    (1902, 405.0, 4720.0, 121.0, 108.0, 112.0, 104.0, None),
    (1903, 450.0, 4960.0, 126.0, 111.0, 120.0, 101.0, 100.0),
    (1904, 432.0, 4680.0, 120.0, 109.0, 116.0, 105.0, 99.0),
]


@pytest.fixture(scope="module")
def worked(spark):
    e = 7
    additions = spark.createDataFrame(
        [(e, y, None, None, a) for y, a, *_ in WORKED],
        "entity_id bigint, year int, annual_increase_cost_price_musd double, cost_index_1880eq100 double, annual_increase_1880usd_musd double",
    )
    employment = spark.createDataFrame([(e, r[0], r[2]) for r in WORKED], "entity_id bigint, year int, employment_thousands double")
    output = spark.createDataFrame([(e, r[0], r[3]) for r in WORKED], "entity_id bigint, year int, manufacturing_output_index double")
    prices = spark.createDataFrame(
        [(e, r[0], r[4], r[5]) for r in WORKED], "entity_id bigint, year int, price_mfg_index double, price_all_commodities_index double"
    )
    productivity = spark.createDataFrame([(e, r[0], r[6]) for r in WORKED], "entity_id bigint, year int, value_product_per_worker_index double")
    wages = spark.createDataFrame(
        [(e, r[0], r[7], "revival", r[6]) for r in WORKED if r[7] is not None],
        "entity_id bigint, year int, real_wages_index double, business_annals_note string, value_product_per_worker_index double",
    )
    annals = spark.createDataFrame([(e, r[0], "revival") for r in WORKED], "entity_id bigint, year int, business_annals_note string")
    capital = paper.fixed_capital_index(clean_rows(additions))
    labor = paper.employment_index(clean_rows(employment))
    return dict(
        capital=capital, labor=labor, output=output, prices=prices, productivity=productivity, wages=wages, annals=annals
    )


def _col(df, name):
    return {r["year"]: r[name] for r in df.orderBy("year").collect()}


def test_capital_stock_and_index(worked):
    cap = worked["capital"]
    assert _col(cap, "total_fixed_capital_1880_dollars") == {1899: 4500, 1900: 4815, 1901: 5175, 1902: 5580, 1903: 6030, 1904: 6462}
    assert _col(cap, "capital_index_1899_100") == {1899: 100, 1900: 107, 1901: 115, 1902: 124, 1903: 134, 1904: 144}


def test_employment_index_rounds_half_away(worked):
    # 1900: 104.5 must round to 105
    assert _col(worked["labor"], "employment_index_1899_100") == {1899: 100, 1900: 105, 1901: 110, 1902: 118, 1903: 124, 1904: 117}


def test_factor_proportions_round_twice(worked):
    out = paper.factor_proportions(worked["labor"], worked["capital"])
    assert _col(out, "labor_to_capital_index_1899_100") == {1899: 100, 1900: 98, 1901: 96, 1902: 95, 1903: 92, 1904: 81}


def test_calibrated_output(worked):
    out = paper.calibrated_output(worked["annals"], worked["labor"], worked["capital"], worked["output"])
    assert _col(out, "product_calculated") == {1899: 101, 1900: 107, 1901: 112, 1902: 121, 1903: 128, 1904: 124}
    assert _col(out, "product_pct_deviation") == {1899: -1.0, 1900: -4.5, 1901: 0.6, 1902: 0.3, 1903: -1.3, 1904: -3.7}


def test_trend_deviations_drop_end_years(worked):
    out = paper.trend_deviations(worked["labor"], worked["capital"], worked["output"])
    assert _col(out, "recorded_product_deviation_from_trend") == {1900: -3.0, 1901: 1.0, 1902: 1.0, 1903: 3.7}
    assert _col(out, "calculated_product_deviation_from_trend") == {1900: -0.1, 1901: -0.8, 1902: 0.4, 1903: 3.4}


def test_alternative_exponents(worked):
    out = paper.alternative_exponents(worked["labor"], worked["capital"], worked["output"])
    assert _col(out, "calculated_product_index") == {1899: 101, 1900: 107, 1901: 113, 1902: 121, 1903: 128, 1904: 127}
    assert _col(out, "calculated_vs_recorded_product_deviation_pct") == {
        1899: -1.0, 1900: -4.6, 1901: 0.2, 1902: -0.1, 1903: -2.0, 1904: -5.5
    }


def test_value_product_uses_rounded_ratio(worked):
    out = paper.value_product(worked["prices"], worked["output"])
    assert _col(out, "price_ratio_mfg_to_all_index") == {1899: 100, 1900: 88, 1901: 90, 1902: 96, 1903: 93, 1904: 94}
    assert _col(out, "value_product_total_index") == {1899: 100, 1900: 90, 1901: 102, 1902: 116, 1903: 117, 1904: 113}


def test_wages_vs_productivity(worked):
    out = paper.wages_vs_productivity(worked["productivity"], worked["wages"])
    assert _col(out, "real_wages_deviation_from_productivity_pct") == {1899: 0.0, 1900: 2.1, 1901: -1.0, 1903: -1.0, 1904: -5.7}


def test_reproduction_mart_timeline(worked):
    w = worked
    mart = paper.reproduction_mart(
        paper.trend_deviations(w["labor"], w["capital"], w["output"]),
        paper.factor_proportions(w["labor"], w["capital"]),
        paper.calibrated_output(w["annals"], w["labor"], w["capital"], w["output"]),
        paper.alternative_exponents(w["labor"], w["capital"], w["output"]),
        paper.value_product(w["prices"], w["output"]),
        w["productivity"],
        paper.wages_vs_productivity(w["productivity"], w["wages"]),
    )
    rows = {r["year"]: r for r in mart.collect()}
    assert sorted(rows) == [1900, 1901, 1902, 1903]
    r1902 = rows[1902]
    assert r1902["value_product_per_worker_index"] == 104
    for c in ["value_product_per_worker_index_1", "real_wages_index", "real_wages_deviation_from_productivity_pct", "business_annals_note"]:
        assert r1902[c] is None
    assert mart.columns == ["entity_id", "year", *paper.MART_COLUMNS]


def test_model_on_worked_example(worked):
    w = worked
    inputs = (
        w["capital"].select("entity_id", "year", F.col("capital_index_1899_100").cast("double").alias("capital"))
        .join(w["labor"].select("entity_id", "year", F.col("employment_index_1899_100").cast("double").alias("labor")), ["entity_id", "year"])
        .join(w["output"].select("entity_id", "year", F.col("manufacturing_output_index").alias("product")), ["entity_id", "year"])
    )
    norm = production.normalize_inputs(inputs, 1899)
    est = production.production_estimates(norm).collect()[0]
    assert est["alpha"] == pytest.approx(0.149893, abs=1e-6)
    assert est["scale"] == pytest.approx(1.000779, abs=1e-6)
    assert est["n_obs"] == 6
    series = {r["year"]: r for r in production.production_series(norm).collect()}
    expected = {
        1899: (101.0, -1.0, 100.077852, 102.728608, -2.650756, 0.000779),
        1900: (105.0, -3.0, 105.379364, 105.426268, -0.046905, 0.033131),
        1901: (112.0, 1.0, 110.821589, 111.724671, -0.903082, -0.019278),
        1902: (120.0, 1.0, 118.973060, 118.447427, 0.525633, -0.016752),
        1903: (122.333333, 3.666667, 125.547633, 121.771132, 3.776501, -0.003590),
        1904: (123.0, -3.0, 120.792702, 123.170167, -2.377465, 0.006606),
    }
    cols = ["product_trend", "product_gap", "product_model", "product_model_trend", "product_model_gap", "product_model_error"]
    for year, values in expected.items():
        for c, v in zip(cols, values):
            assert series[year][c] == pytest.approx(v, abs=1e-6), (year, c)


def test_exact_fit_panel(spark):
    # made-up panel: A and B follow the model exactly, C has a constant capital-labor ratio
    cells = {
        "A": [(1899, 100, 100, 100), (1900, 1600, 100, 200), (1901, 8100, 100, 300), (1902, 100, 1600, 800)],
        "B": [(1899, 10, 5, 2), (1900, 40, 5, 4), (1901, 90, 5, 6), (1902, 10, 20, 4)],
        "C": [(1899, 1, 1, 1), (1900, 2, 2, 3), (1901, 4, 4, 5), (1902, 8, 8, 7)],
    }
    rows = [(k, y, float(c), float(l), float(p)) for k, vs in cells.items() for y, c, l, p in vs]
    inputs = spark.createDataFrame(rows, "entity string, year int, capital double, labor double, product double")
    norm = production.normalize_inputs(inputs, 1899, ("entity",))
    est = {r["entity"]: r for r in production.production_estimates(norm, ("entity",)).collect()}
    assert est["A"]["alpha"] == pytest.approx(0.25, abs=1e-12) and est["A"]["scale"] == pytest.approx(1.0, abs=1e-12)
    assert est["B"]["alpha"] == pytest.approx(0.5, abs=1e-12) and est["B"]["scale"] == pytest.approx(1.0, abs=1e-12)
    assert est["C"]["alpha"] is None and est["C"]["scale"] is None
    series = production.production_series(norm, ("entity",)).collect()
    for r in series:
        if r["entity"] in ("A", "B"):
            assert abs(r["product_model_error"]) < 1e-12
        else:
            assert r["product_model"] is None and r["product_model_error"] is None
