"""Edge cases of the model and the feed: clock changes, constant ratios, extreme values, replaced tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from factorpanel.functions.numeric import nearest_int
from factorpanel.jobs import paper
from factorpanel.operators.align import attach_parameters
from factorpanel.operators.revisions import latest_versions
from factorpanel.plans import production
from factorpanel.plans.panel import supplier_nation_panel
from factorpanel.sources import current_store
from factorpanel.sources.ingest import ingest_long_sources, registry_unpivot
from factorpanel.sources.tables import read_table

FEED = "series_code string, source string, entity_id bigint, year int, value double, revised_at timestamp_ntz"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_latest_version_around_clock_changes(spark, zone):
    stamps = [(dt.datetime(2000, 4, 2, 2, 30), dt.datetime(2000, 4, 2, 3, 15)), (dt.datetime(2000, 10, 29, 1, 10), dt.datetime(2000, 10, 29, 1, 50))]
    rows = [("A", "hist", i, 1900, float(k), s) for i, pair in enumerate(stamps) for k, s in enumerate(pair)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r.entity_id: (r.value, r.revised_at) for r in latest_versions(spark.createDataFrame(rows, FEED)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {i: (1.0, pair[1]) for i, pair in enumerate(stamps)}


@pytest.mark.parametrize("factor", [3, 0.7, 1.3, 0.1])
def test_constant_capital_labor_ratio_has_no_fit(spark, factor):
    rows = [(1, 1899 + i, 100.0 + 7.3 * i, factor * (100.0 + 7.3 * i), 90.0 + 11.1 * i) for i in range(8)]
    inputs = spark.createDataFrame(rows, "entity_id bigint, year int, capital double, labor double, product double")
    norm = production.normalize_inputs(inputs, 1899, ("entity_id",))
    fit = production.production_estimates(norm).first()
    assert (fit.alpha, fit.scale, fit.n_obs) == (None, None, 8)
    assert production.production_series(norm).where("product_model IS NOT NULL").count() == 0


def test_whole_number_beyond_int_is_null(spark):
    rows = spark.createDataFrame([(1e14,), (2.5,)], "x double").select(nearest_int(F.col("x")).alias("x")).collect()
    assert [r.x for r in rows] == [None, 2]


def test_parameters_without_keys_keep_every_row(spark):
    params = spark.createDataFrame([(0.25, 1.0), (0.3, 2.0)], "alpha double, scale double")
    assert attach_parameters(spark.range(3), params, keys=()).count() == 6


def test_ingest_replaces_a_managed_table(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS replaced")
    spark.range(3).write.mode("overwrite").saveAsTable("replaced.hist")
    feed = spark.createDataFrame([("A", "hist", 1, 1900, 1.0, dt.datetime(2000, 1, 1))], FEED)
    assert ingest_long_sources(feed, ("hist",), "replaced").count() == 1
    assert spark.table("replaced.hist").count() == 1


def test_merging_again_keeps_one_row_a_key(spark, tmp_path):
    rows = [("A", "hist", i, 1900, 1.0, dt.datetime(2000, 1, 1)) for i in range(50)]
    feed = spark.createDataFrame(rows, FEED)
    for partitions in (8, 16):
        current_store.merge_observations(feed.repartition(partitions), str(tmp_path / "store"))
    assert current_store.read_current(spark, str(tmp_path / "store")).count() == 50


def test_a_stopped_merge_changes_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    first = spark.createDataFrame([("A", "hist", 1, 1900, 1.0, dt.datetime(2000, 1, 1))], FEED)
    later = spark.createDataFrame([("A", "hist", 1, 1900, 2.0, dt.datetime(2000, 1, 2))], FEED)
    current_store.merge_observations(first, store)
    before = current_store.read_current(spark, store)
    stopped = current_store.merge_observations(later, store)
    os.remove(f"{stopped}/_SUCCESS")  # as if the merge had ended before all files were in place
    assert [r.value for r in current_store.read_current(spark, store).collect()] == [1.0]
    current_store.merge_observations(later, store)
    assert [r.value for r in current_store.read_current(spark, store).collect()] == [2.0]
    assert [r.value for r in before.collect()] == [1.0]


def test_scenario_table_of_any_length(spark, monkeypatch):
    count = 40_000
    codes = F.array(*(F.struct(F.lit(f).alias("factor"), F.lit(f).alias("series_code")) for f in production.FACTORS))
    none = F.lit(None).cast("string")
    specs = spark.range(count).select(F.col("id").cast("string").alias("scenario"), F.lit(1900).alias("base_year"), F.inline(codes))
    specs = specs.select("*", F.lit("long").alias("layout"), *(none.alias(c) for c in ("table_name", "column_name", "source")))
    current = spark.createDataFrame([(f, 1, 1900, 1.0) for f in production.FACTORS], "series_code string, entity_id bigint, year int, value double")
    for most in (production.BROADCAST_SPECS, 10):
        monkeypatch.setattr(production, "BROADCAST_SPECS", most)
        assert production.assemble_inputs(specs, current, {}).count() == count


def test_registry_keeps_every_entry_of_a_column(spark):
    table = spark.createDataFrame([(1, 1900, 2.0)], "entity_id bigint, year int, x double")
    columns = "series_id string, table_name string, column_name string, raw boolean, description string, unit string"
    entries = [(f"S{i}", "t", "x", True, "d", "index") for i in range(120_000)]
    registry = spark.createDataFrame(entries[:2], columns)
    assert sorted(r.series_id for r in registry_unpivot({"t": table}, registry).collect()) == ["S0", "S1"]
    assert registry_unpivot({"t": table}, spark.createDataFrame(entries, columns)).count() == len(entries)
    with pytest.raises(ValueError, match="t.missing"):
        registry_unpivot({"t": table}, spark.createDataFrame([("S", "t", "missing", True, "d", "index")], columns))


def test_capital_components_keep_every_input_measure(spark, sf0001):
    stored = read_table(spark, sf0001, "capital_components")
    out = paper.capital_components(spark, sf0001)
    assert "specified_capital_goods_value_musd" in out.columns
    assert out.columns == [*stored.columns, "capital_total_musd"]
    assert out.select(*stored.columns).exceptAll(stored).isEmpty()


def test_suppliers_without_a_nation_form_an_entity_of_their_own(spark):
    lines = spark.createDataFrame(
        [(1, 10.0, 2.0, dt.date(1995, 1, 1)), (2, 20.0, 3.0, dt.date(1995, 5, 1)), (3, 1.0, 1.0, dt.date(1995, 5, 1)), (None, 5.0, 1.0, dt.date(1995, 1, 1))],
        "l_suppkey bigint, l_extendedprice double, l_quantity double, l_shipdate date",
    )
    suppliers = spark.createDataFrame([(1, 7), (2, None)], "s_suppkey bigint, s_nationkey int")
    rows = {tuple(r) for r in supplier_nation_panel(lines, suppliers).select("entity", "year", "capital", "labor", "product").collect()}
    assert rows == {(7, 1995, 1000, 2.0, 1), (None, 1995, 2000, 3.0, 1)}
