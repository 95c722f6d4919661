"""Fits over vintages, growing frames and whole panels, each against a separate fit of every case."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorpanel.jobs import common, feeds, model
from factorpanel.operators import conform
from factorpanel.operators.revisions import latest_versions, vintage_versions
from factorpanel.plans import production, refresh
from factorpanel.sources.tables import read_table
from tests.compare import assert_same_rows

NORM = "scenario string, entity_id bigint, year int, capital_norm double, labor_norm double, product_norm double"


@pytest.fixture(scope="module")
def panel():
    """Invented entities with gaps, NULLs, zeros, a constant ratio, and too few years."""
    draw = np.random.default_rng(4)
    rows = []
    for entity in range(8):
        capital, labor = np.exp(np.cumsum(draw.normal(0.03, 0.05, (2, 30)), axis=1)) * 100
        product = capital**0.3 * labor**0.6 * np.exp(draw.normal(0, 0.02, 30))
        if entity == 5:
            capital = labor * 1.1
        for i in range(2 if entity == 6 else 1 if entity == 7 else 30):
            if i % 11 != 5:
                value = [capital[i], labor[i], product[i]]
                if i % 13 == 7:
                    value[i % 3] = [None, 0.0, -1.0][entity % 3]
                rows.append(("ab"[entity % 2], entity, 1900 + i, *(None if x is None else float(x) for x in value)))
    return rows


def pairs(rows):
    """Log ratios of the rows that a restricted fit uses."""
    out = []
    for *_, k, l_, p in rows:
        if None not in (k, l_, p) and l_ != 0 and k / l_ > 0 and p / l_ > 0:
            out.append((math.log(k / l_), math.log(p / l_)))
    return np.array(out).reshape(-1, 2)


def fit(found):
    if len(found) < 2 or np.ptp(found[:, 0]) < 1e-12:
        return None, None
    slope, intercept = np.polyfit(found[:, 0], found[:, 1], 1)
    return float(slope), float(math.exp(intercept))


def near(a, b):
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9))


def test_backtest_equals_a_refit_for_every_row(spark, panel):
    df = spark.createDataFrame(panel, NORM)
    found = {(x.entity_id, x.year): x for x in production.forecast_backtest(df).collect()}
    expected = {}
    for row in panel:
        earlier = pairs([x for x in panel if x[1] == row[1] and x[2] < row[2]])
        if len(earlier) >= 10:
            alpha, scale = fit(earlier)
            k, l_, p = row[3:]
            positive = k is not None and l_ is not None and k > 0 and l_ > 0
            predicted = scale * k**alpha * l_ ** (1 - alpha) if positive and alpha is not None else None
            error = predicted / p - 1 if predicted is not None and p else None
            expected[row[1], row[2]] = (len(earlier), alpha, predicted, error)
    assert found.keys() == expected.keys() and len(found) > 50
    for key, (n, alpha, predicted, error) in expected.items():
        x = found[key]
        assert x.n_obs == n and near(x.alpha, alpha) and near(x.product_predicted, predicted) and near(x.forecast_error, error)
    assert any(x.alpha is None for x in found.values())


def test_free_exponents_equal_a_solver(spark, panel):
    odd = [("a", 20, 1900 + i, 100.0, 90.0 + i, 80.0 + i) for i in range(9)]  # constant capital
    odd += [("a", 21, 1900 + i, 100.0 + i, 90.0 + i * i, 50.0) for i in range(9)]  # constant product
    rows = panel + odd
    found = {x.entity_id: x for x in production.unrestricted_estimates(spark.createDataFrame(rows, NORM)).collect()}
    assert len(found) == 10
    for entity, x in found.items():
        used = np.array([r[3:] for r in rows if r[1] == entity and None not in r[3:] and min(r[3:]) > 0]).reshape(-1, 3)
        assert x.n_obs == len(used)
        if entity in (5, 6, 7, 20):  # nearly one regressor, too few rows, constant capital
            assert (x.capital_exponent, x.labor_exponent, x.returns_to_scale, x.scale, x.r_squared) == (None,) * 5
            continue
        k, l_, y = np.log(used).T
        solved, residual, *_ = np.linalg.lstsq(np.column_stack([k, l_, np.ones(len(k))]), y, rcond=None)
        assert near(x.capital_exponent, solved[0]) and near(x.labor_exponent, solved[1]) and near(x.scale, math.exp(solved[2]))
        assert near(x.returns_to_scale, solved[0] + solved[1])
        assert near(x.r_squared, None if entity == 21 else 1 - residual[0] / ((y - y.mean()) ** 2).sum())


def test_common_exponent_equals_a_regression_with_a_dummy_an_entity(spark, panel):
    rows = [*panel, *(("c", 30, 1900 + i, 100.0, 50.0, 70.0 + i) for i in range(5)), ("d", 31, 1900, 1.0, 1.0, 1.0)]
    found = {x.scenario: x for x in production.common_estimates(spark.createDataFrame(rows, NORM)).collect()}
    assert found.keys() == {"a", "b", "c"}
    assert (found["c"].alpha, found["c"].r_squared, found["c"].n_entities, found["c"].n_obs) == (None, None, 1, 5)
    for scenario in "ab":
        groups = [pairs([r for r in rows if r[:2] == (scenario, e)]) for e in range(8)]
        groups = [g for g in groups if len(g) >= 2]
        x, y = np.concatenate(groups).T
        owner = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        solved, residual, *_ = np.linalg.lstsq(np.column_stack([x, owner[:, None] == np.arange(len(groups))]), y, rcond=None)
        within = sum(((g[:, 1] - g[:, 1].mean()) ** 2).sum() for g in groups)
        assert near(found[scenario].alpha, solved[0]) and near(found[scenario].r_squared, 1 - residual[0] / within)
        assert (found[scenario].n_entities, found[scenario].n_obs) == (len(groups), len(x))


def test_growth_parts_add_up_across_missing_years(spark, panel):
    found = {(x.entity_id, x.year): x for x in production.growth_accounting(spark.createDataFrame(panel, NORM)).collect()}
    expected = 0
    for entity in range(8):
        rows = [x for x in panel if x[1] == entity]
        alpha = fit(pairs(rows))[0]
        for before, row in zip(rows[:-1], rows[1:], strict=True):
            x, expected = found[entity, row[2]], expected + 1
            k, l_, p = (math.log(b / a) if a and b and min(a, b) > 0 else None for a, b in zip(before[3:], row[3:], strict=True))
            assert x.previous_year == before[2] and near(x.product_growth, p)
            assert near(x.capital_contribution, None if None in (alpha, k) else alpha * k)
            assert near(x.labor_contribution, None if None in (alpha, l_) else (1 - alpha) * l_)
            assert near(x.residual, None if None in (alpha, k, l_, p) else p - alpha * k - (1 - alpha) * l_)
    assert len(found) == expected


def test_vintages_equal_separate_resolutions(spark, sf0001, odd):
    for root in (sf0001, odd):
        feed = read_table(spark, root, "observations")
        vintages = vintage_versions(feed, model.VINTAGES).cache()
        for year in (1920, 1950, 1990, 2020):
            known = feed.where(F.col("revised_at") < F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz"))
            own, separate = vintages.where(F.col("vintage") == year).drop("vintage"), latest_versions(known)
            assert own.exceptAll(separate).isEmpty() and own.count() == separate.count() > 0
        vintages.unpersist()


def test_keys_that_are_ambiguous_for_some_vintages_only(spark):
    def row(year, value):
        return ("A", "hist", 1, 1900, value, dt.datetime(year, 6, 1))

    feed = spark.createDataFrame([row(1915, 1.0), row(1925, 2.0), row(1925, 3.0), row(1945, 4.0)], "series_code string, source string, entity_id bigint, year int, value double, revised_at timestamp_ntz")
    found = {x.vintage: x.value for x in vintage_versions(feed, range(1910, 1961, 10)).collect()}
    assert found == {1920: 1.0, 1950: 4.0, 1960: 4.0}


def test_vintage_fits_equal_fits_of_filtered_input(spark, sf0001):
    found = model.vintage_estimates(spark, sf0001).toPandas()
    feed = read_table(spark, sf0001, "observations")
    for year in (1930, 2000):
        known = latest_versions(feed.where(F.col("revised_at") < F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz")))
        inputs = production.assemble_inputs(common.HIST_LEVELS, known, {})
        alone = production.production_estimates(production.normalize_inputs(inputs, 1899)).toPandas()
        own = found[found.vintage == year].drop(columns="vintage")
        assert_same_rows(own, alone, str(year))


def test_refreshed_model_equals_a_rebuild(spark, odd, tmp_path):
    feed = read_table(spark, odd, "observations")
    location = str(tmp_path / "model")

    def apply(rows):
        return refresh.refresh_model(rows, location, common.HIST_LEVELS, common.BASE_YEAR)

    def stored(part):
        return refresh.read_model(spark, location, part).toPandas()

    def rebuilt(rows):
        norm = production.normalize_inputs(production.assemble_inputs(common.HIST_LEVELS, latest_versions(rows), {}).drop("scenario", "base_year"), 1899)
        return production.production_estimates(norm).toPandas(), production.production_series(norm).toPandas()

    edges = [dt.datetime(y, 1, 1) for y in (1, 1960, 2015, 2024, 9999)]
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        stamp = F.col("revised_at")
        batch = feed.where((stamp >= F.lit(start).cast("timestamp_ntz")) & (stamp < F.lit(end).cast("timestamp_ntz")))
        before = stored("estimates").set_index("entity_id")
        moved = apply(batch).toPandas().set_index("entity_id")
        estimates, series = rebuilt(feed.where(stamp < F.lit(end).cast("timestamp_ntz")))
        assert_same_rows(stored("estimates"), estimates, "estimates")
        assert_same_rows(stored("series")[list(series.columns)], series, "series")
        for entity, row in moved.iterrows():
            assert near(row.alpha_before if row.alpha_before == row.alpha_before else None, _value(before, entity))
    files = {p: p.stat().st_mtime_ns for part in ("estimates", "series") for p in (tmp_path / "model" / part).rglob("*")}
    assert apply(batch).count() == 0  # the same batch again
    assert files == {p: p.stat().st_mtime_ns for part in ("estimates", "series") for p in (tmp_path / "model" / part).rglob("*")}


def _value(estimates, entity):
    value = estimates.alpha.get(entity)
    return None if value is None or value != value else float(value)


def test_an_entity_that_loses_its_inputs_leaves_the_model(spark, tmp_path):
    # Invented feed: a tie in the second batch makes the base year's capital ambiguous.
    def rows(entity, day, capital):
        values = {"HK1001": capital, "HL1001": 2.0, "HP1001": 3.0}
        return [(code, "hist", entity, 1899, value, dt.datetime(2000, 1, day)) for code, value in values.items()]

    schema = "series_code string, source string, entity_id bigint, year int, value double, revised_at timestamp_ntz"
    location = str(tmp_path / "model")
    first = spark.createDataFrame(rows(1, 1, 1.0) + rows(2, 1, 1.0), schema)
    refresh.refresh_model(first, location, common.HIST_LEVELS, 1899)
    report = refresh.refresh_model(spark.createDataFrame(rows(1, 1, 9.0)[:1], schema), location, common.HIST_LEVELS, 1899).collect()
    assert [(x.entity_id, x.n_obs_before, x.n_obs_after) for x in report] == [(1, 1, None)]
    for part in ("estimates", "series"):
        assert [x.entity_id for x in refresh.read_model(spark, location, part).collect()] == [2]


def test_unusable_rows_are_set_aside_with_a_reason(spark):
    # Made-up feed with misspelled codes.
    day = [dt.datetime(2000, 1, d) for d in range(1, 5)]
    rows = [
        (" hk-1001", "hist", 1, 1900, 1.0, day[0]),
        ("HK1001", "hist", 1, 1900, 2.0, day[1]),
        ("hk1001 ", "hist", 1, 1900, 2.0, day[1]),
        ("HK-1001", "hist", 1, 1901, 3.0, day[2]),
        ("HK1001", "hist", 1, 1901, None, day[2]),
        ("HK1001", "hist", 1, 1901, 5.0, day[0]),
        ("HK1001-", "hist", 1, None, 5.0, day[3]),
    ]
    feed = spark.createDataFrame(rows, "series_code string, source string, entity_id bigint, year int, value double, revised_at timestamp_ntz")
    assert [tuple(x) for x in conform.conform_observations(feed).collect()] == [("HK1001", "hist", 1, 1900, 2.0, day[1])]
    aside = {(x.series_code, x.year, x.value, x.reason) for x in conform.quarantined_observations(feed).collect()}
    assert aside == {("HK-1001", 1901, 3.0, conform.TIED), ("HK1001", 1901, None, conform.TIED), ("HK1001-", None, 5.0, conform.NO_YEAR)}


def test_conformed_and_quarantined_rows_are_stored(spark, odd):
    found = feeds.conformed_feed_run(spark, odd)
    assert spark.table("conformed.observations").count() == found.count() > 0
    reasons = {x.reason for x in spark.table("conformed.quarantine").select("reason").distinct().collect()}
    assert reasons == {conform.TIED, conform.NO_YEAR}
