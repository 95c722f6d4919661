"""Approximate summaries against brute force, failure paths, reruns and plan shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from factorpanel.jobs import common, feeds, model, primitives
from factorpanel.jobs import paper as paper_jobs
from factorpanel.operators.quality import ContractError, audit_contract
from factorpanel.plans import production
from factorpanel.sources.tables import read_table
from tests.compare import duck


def test_alpha_quantiles_within_rank_bounds(spark, sf0001):
    est = model.scenario_estimates(spark, sf0001).where(F.col("alpha").isNotNull()).toPandas()
    out = {r["scenario"]: r for r in model.alpha_quantiles_approx(spark, sf0001).collect()}
    assert set(out) == set(est["scenario"])
    for scenario, group in est.groupby("scenario"):
        alphas = sorted(group["alpha"])
        n = len(alphas)
        row = out[scenario]
        assert row["n_entities"] == n
        for q, col in [(0.1, "alpha_q10"), (0.5, "alpha_q50"), (0.9, "alpha_q90")]:
            value = row[col]
            assert value in alphas
            ranks = [i + 1 for i, a in enumerate(alphas) if a == value]
            assert any(abs(r - q * n) <= max(0.01 * n, 1) for r in ranks), (scenario, col, ranks, q * n)


def test_series_coverage_against_exact(spark, sf0001):
    out = {r["series_code"]: r for r in primitives.series_coverage_approx(spark, sf0001).collect()}
    exact = duck(sf0001).execute(
        "SELECT series_code, count(*) n, min(year) lo, max(year) hi, count(DISTINCT entity_id) d FROM observations GROUP BY 1"
    ).fetchall()
    assert len(out) == len(exact)
    for code, n, lo, hi, d in exact:
        r = out[code]
        assert (r["n_rows"], r["first_year"], r["last_year"]) == (n, lo, hi)
        assert abs(r["approx_entities"] - d) <= math.ceil(0.02 * d)


def test_audit_contract_names_missing_columns(spark, sf0001):
    series = model.production_series(spark, sf0001).drop("product_gap", "product_model")
    with pytest.raises(ContractError) as err:
        audit_contract(series, model.SERIES_COLUMNS)
    assert "product_gap" in str(err.value) and "product_model" in str(err.value)


def test_audit_contract_counts(spark, sf0001):
    out = {r["column_name"]: r for r in model.audit_contract(spark, sf0001).collect()}
    n = model.production_series(spark, sf0001).count()
    assert set(out) == set(model.SERIES_COLUMNS)
    assert all(r["row_count"] == n for r in out.values())


def test_scenario_naming_missing_column_fails(spark, sf0001):
    rows = production.scenario_spec_rows(
        "broken",
        1899,
        {
            "capital": {"layout": "wide", "table_name": "fixed_capital_index", "column_name": "no_such_column"},
            "labor": {"layout": "wide", "table_name": "no_such_table", "column_name": "x"},
            "product": {"layout": "long", "source": "hist", "series_code": "HP1001"},
        },
    )
    specs = common.spec_frame(spark, rows)
    with pytest.raises(production.ScenarioError) as err:
        production.assemble_inputs(specs, common.current_observations(spark, sf0001), common.wide_sources(spark, sf0001))
    assert "no_such_column" in str(err.value) and "no_such_table" in str(err.value)


def test_unknown_code_scenario_is_empty_and_others_unaffected(spark, sf0001):
    est = model.scenario_estimates(spark, sf0001)
    per = {r["scenario"]: r["count"] for r in est.groupBy("scenario").count().collect()}
    assert "stale_codes" not in per
    assert per.get("hist_levels", 0) > 0


def test_mixed_layout_equals_all_wide(spark, sf0001):
    # the same product series taken from the cleaned wide table or the registry-shaped long form agree
    wide = production.scenario_spec_rows(
        "wide",
        1899,
        {
            "capital": {"layout": "wide", "table_name": "fixed_capital_index", "column_name": "capital_index_1899_100"},
            "labor": {"layout": "wide", "table_name": "employment_index", "column_name": "employment_index_1899_100"},
            "product": {"layout": "wide", "table_name": "output_index", "column_name": "manufacturing_output_index"},
        },
    )
    sources = common.wide_sources(spark, sf0001)
    out = sources["output_index"]
    as_long = out.select(
        F.lit("PRODUCT").alias("series_code"), F.lit("x").alias("source"), "entity_id", "year",
        F.col("manufacturing_output_index").alias("value"), F.lit(None).cast("timestamp_ntz").alias("revised_at"),
    )
    mixed = [r if r[2] != "product" else ("mixed", 1899, "product", "long", "observations", None, "x", "PRODUCT") for r in wide]
    mixed = [("mixed",) + r[1:] for r in mixed]
    a = production.assemble_inputs(common.spec_frame(spark, wide), as_long.limit(0), sources).drop("scenario")
    b = production.assemble_inputs(common.spec_frame(spark, mixed), as_long, sources).drop("scenario")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_rerun_gives_same_tables(spark, sf0001):
    first = feeds.ingest_long_sources(spark, sf0001).count()
    n1 = {s: spark.table(f"raw.{s}").count() for s in ("hist", "census")}
    second = feeds.ingest_long_sources(spark, sf0001).count()
    n2 = {s: spark.table(f"raw.{s}").count() for s in ("hist", "census")}
    assert n1 == n2
    assert second == read_table(spark, sf0001, "observations").count() == first
    assert spark.table("raw.hist").columns == ["series_code", "entity_id", "year", "value", "revised_at"]


def test_paper_tables_run_stores_tables(spark, sf0001):
    mart = paper_jobs.paper_tables_run(spark, sf0001)
    assert mart.count() == paper_jobs.reproduction_mart(spark, sf0001).count()
    for name in ["capital_components", "capital_goods_shares", "fixed_capital_index", "employment_index", "factor_proportions",
                 "calibrated_output", "trend_deviations", "alternative_exponents", "value_product", "wages_vs_productivity"]:
        assert spark.catalog.tableExists(f"paper.{name}")
    assert spark.table("supporting.capital_components").count() == read_table(spark, sf0001, "capital_components").count()


def test_report_datasets_run_writes_side_tables(spark, sf0001):
    chart = model.report_datasets_run(spark, sf0001)
    series_rows = chart.where(F.col("measure") == "capital_norm").count()
    assert chart.count() == 8 * series_rows
    curves = spark.table("reports.labor_productivity_curve")
    assert curves.count() == 160 * spark.table("reports.capital_productivity_curve").select("entity_id").distinct().count()
    assert spark.table("reports.productivity_scatter").count() == 2 * series_rows


def test_data_tests_list_offending_keys(spark, odd):
    results = {(r["test"], r["table_name"], r["column_name"], r["source"]): r["failures"] for r in feeds.data_tests_run(spark, odd).collect()}
    assert len(results) == 9
    offenders = spark.table("data_tests.offenders")
    assert offenders.where(F.col("test") == "unique:employment:entity_id,year").count() == results[("unique", "employment", "entity_id,year", None)]
    assert offenders.where(F.col("test") == "unique:observations:series_code,entity_id,year:hist").count() == results[
        ("unique", "observations", "series_code,entity_id,year", "hist")
    ]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf(spark, sf0001):
    for fn in [model.production_series, model.scenario_estimates, primitives.registry_unpivot, model.chart_series]:
        plan = _plan(fn(spark, sf0001))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_model_chain_shares_one_entity_partitioning(spark, sf0001):
    specs = common.spec_frame(spark, common.HIST_LEVELS)
    assembled = production.assemble_inputs(specs, common.current_observations(spark, sf0001, ["HK1001", "HL1001", "HP1001"]), {})
    before = _plan(assembled).count("Exchange hashpartitioning")
    series = production.production_series(production.normalize_inputs(assembled, 1899, ("scenario", "entity_id")), ("scenario", "entity_id"))
    plan = _plan(series)
    # rebasing, trends and the fit add no shuffle after assembly
    assert plan.count("Exchange hashpartitioning") == before == 2
    assert "SinglePartition" not in plan


def test_filters_reach_the_scan(spark, sf0001):
    cur = common.current_observations(spark, sf0001, ["HK1001"])
    text = cur._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "HK1001" in text


def test_attach_parameters_single_series(spark):
    from factorpanel.operators.align import attach_parameters

    df = spark.createDataFrame([(1899, 1.0), (1900, 2.0)], "year int, v double")
    params = spark.createDataFrame([(0.25, 1.5)], "alpha double, scale double")
    out = attach_parameters(df, params, keys=()).collect()
    assert [(r["year"], r["alpha"], r["scale"]) for r in out] == [(1899, 0.25, 1.5), (1900, 0.25, 1.5)]
    assert attach_parameters(df, params.limit(0), keys=()).count() == 0


def test_ingest_sources_keeps_listed_columns(spark, sf0001):
    from factorpanel.sources.ingest import ingest_sources

    path = f"{sf0001}/employment.parquet"
    first = ingest_sources(spark, {"employment_src": (path, ["year", "employment_thousands"])})["employment_src"]
    assert first.columns == ["year", "employment_thousands"]
    n = first.count()
    again = ingest_sources(spark, {"employment_src": (path, ["year", "employment_thousands"])})["employment_src"]
    assert again.count() == n == read_table(spark, sf0001, "employment").count()


def test_sort_by_period_puts_null_last(spark):
    from factorpanel.operators.align import sort_by_period

    df = spark.createDataFrame([(1, None), (1, 1901), (1, 1900)], "entity_id bigint, year int")
    assert [r["year"] for r in sort_by_period(df, ["entity_id"]).collect()] == [1900, 1901, None]


def test_order_line_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(model.supplier_nation_production_series(spark, sf0001))
    scan = [line for line in plan.splitlines() if "lineitem" in line and "FileScan" in line][0]
    assert "ReadSchema: struct<l_suppkey:bigint,l_quantity:double,l_extendedprice:double,l_shipdate:timestamp_ntz>" in scan
    assert "IsNotNull(l_shipdate)" in scan and "IsNotNull(l_suppkey)" in scan
    # lines are aggregated per supplier and year before the supplier join
    assert plan.index("HashAggregate(keys=[l_suppkey") > plan.index("Join")


def _filled_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_current_observations_stay_dealt_over_all_tasks(spark, sf0001):
    assert _filled_partitions(common.current_observations(spark, sf0001)) == 8


def test_model_inputs_stay_dealt_over_all_tasks(spark, sf0001):
    assert _filled_partitions(model.assemble_inputs(spark, sf0001)) > 1


def test_repeated_keys_are_counted_by_all_tasks(spark, sf0001):
    assert _filled_partitions(primitives.check_unique_combination(spark, sf0001)) == 8


def _sorts_before_dealing(df) -> bool:
    """Whether rows are sorted or combined in their input splits, below the lowest shuffle of the plan."""
    below = _plan(df).rpartition("Exchange hashpartitioning")[2]
    return "Sort" in below or "Aggregate" in below


def test_cleaned_tables_are_dealt_by_key_before_they_are_sorted(spark, sf0001):
    assert not _sorts_before_dealing(common.clean(spark, sf0001, "capital_additions"))
