"""Stored tables: logs of batches that stay small, and names that switch from one version to the next."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from factorpanel.jobs import feeds, model
from factorpanel.operators.revisions import latest_versions
from factorpanel.sources import current_store, run_log
from factorpanel.sources.tables import publish, read_table

FEED = "series_code string, source string, entity_id bigint, year int, value double, revised_at timestamp_ntz"


def stored_bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names)


def test_small_batches_cost_small_writes_and_storage_stays_level(spark, tmp_path):
    store = str(tmp_path / "store")
    ids = spark.range(60_000, numPartitions=2)
    columns = ["'A' AS series_code", "'hist' AS source", "id AS entity_id", "1900 AS year", "rand(1) AS value"]
    first = ids.selectExpr(*columns, "timestamp_ntz'2000-01-01' AS revised_at")
    base = current_store.merge_observations(first, store)
    whole = stored_bytes(base)
    sizes, totals = [], []
    for day in range(20):
        stamp = dt.datetime(2001, 1, 1) + dt.timedelta(days=day)
        batch = spark.createDataFrame([("A", "hist", i, 1900, float(day), stamp) for i in range(day, day + 100)], FEED)
        sizes.append(stored_bytes(current_store.merge_observations(batch, store)))
        totals.append(stored_bytes(store))
    assert max(sizes) < whole / 20
    assert max(totals) < 1.2 * whole
    assert len(run_log.live_runs(spark, store)) <= 8
    assert os.path.exists(base)  # the large run was never rewritten
    values = {x.entity_id: x.value for x in current_store.read_current(spark, store).where("entity_id < 119").collect()}
    assert values == {i: float(min(i, 19)) for i in range(119)}
    assert current_store.read_current(spark, store).count() == 60_000


def test_tasks_of_the_store_stay_small_as_batches_grow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(current_store, "TASK_ROWS", 1_000)
    store = str(tmp_path / "store")
    columns = ["IF(id % 2 = 0, 'A', 'B') AS series_code", "'hist' AS source", "id AS entity_id"]
    columns += ["CAST(1900 + id % 50 AS int) AS year", "1.0D AS value"]
    for rows in (500, 20_000):
        batch = spark.range(rows).selectExpr(*columns, "timestamp_ntz'2000-01-01' AS revised_at")
        written = spark.read.parquet(current_store.merge_observations(batch, store))
        files = [x["count"] for x in written.groupBy(F.input_file_name()).count().collect()]
        assert sum(files) == rows
        assert max(files) < 1_500
    current = current_store.read_current(spark, store)
    assert current.count() == 20_000
    assert current.rdd.glom().map(len).max() < 1_500


def test_only_runs_written_by_this_process_are_deleted(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    batches = [spark.createDataFrame([("A", "hist", i, 1900, 1.0, dt.datetime(2000, 1, 1))], FEED) for i in range(12)]
    for batch in batches[:4]:
        current_store.merge_observations(batch, store)
    earlier = set(os.listdir(store))
    monkeypatch.setattr(run_log, "_written", set())  # as in a new process
    for batch in batches[4:]:
        current_store.merge_observations(batch, store)
    assert earlier <= set(os.listdir(store))
    assert run_log.replaced_runs(spark, store)
    assert current_store.read_current(spark, store).count() == 12


def test_a_result_outlives_the_next_version_of_its_table(spark, sf0001, odd):
    first = model.model_series_run(spark, sf0001)
    before = first.count()
    second = model.model_series_run(spark, odd)
    assert first.count() == before != second.count()
    assert spark.table("model.series").count() == second.count()


def test_publishing_replaces_rows_and_columns(spark):
    one = publish(spark.range(3).withColumn("x", F.lit(1)), "switched.t", "table")
    publish(spark.range(5).withColumn("x", F.lit(2)), "switched.t", "table")
    assert [one.count(), spark.table("switched.t").count()] == [3, 5]
    publish(spark.range(2).withColumn("y", F.lit("a")), "switched.t", "table")
    assert spark.table("switched.t").columns == ["id", "y"]


def test_current_observations_are_read_by_name(spark, sf0001, odd):
    for root in (sf0001, odd):
        feeds.publish_current_observations(spark, root)
        stored, expected = spark.table("current_observations"), latest_versions(read_table(spark, root, "observations"))
        assert stored.columns == expected.columns
        assert stored.exceptAll(expected).isEmpty() and stored.count() == expected.count()
