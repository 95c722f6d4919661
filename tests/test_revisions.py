"""Revision merge: latest version wins, ties drop the key, batches merge in any order."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from factorpanel.operators.revisions import latest_versions
from factorpanel.sources.current_store import merge_observations, read_ambiguous, read_current
from factorpanel.sources.schemas import OBSERVATIONS
from factorpanel.sources.tables import read_table
from factorpanel.streaming.observations import start_observation_merge
from tests.compare import assert_same_rows


def _t(day):
    return dt.datetime(2000, 1, day)


# Made-up feed rows for the test: (series_code, source, entity_id, year, value, revised_at)
ROWS = [
    ("HK1001", "hist", 1, 1900, 1.0, _t(1)),
    ("HK1001", "hist", 1, 1900, 2.0, _t(2)),  # later revision wins
    ("HK1001", "hist", 1, 1901, 5.0, _t(3)),
    ("HK1001", "hist", 1, 1901, 5.0, _t(3)),  # exact repeat counts once
    ("HK1001", "hist", 1, 1902, 7.0, _t(4)),
    ("HK1001", "hist", 1, 1902, 8.0, _t(4)),  # tie between different rows: ambiguous
    ("HK1001", "hist", 1, 1902, 6.0, _t(1)),  # older row cannot resolve the tie
    ("HK1001 ", "hist", 1, 1900, 9.0, _t(5)),  # padded code is its own series
    ("HK1001", "hist", 1, None, 3.0, _t(5)),  # NULL year left out
    ("HK1001", "hist", 2, 1900, None, _t(6)),  # NULL value kept as a value
    ("HK1001", "hist", 2, 1900, 4.0, _t(5)),
]


def _expected(spark):
    return spark.createDataFrame(
        [
            ("HK1001", "hist", 1, 1900, 2.0, _t(2)),
            ("HK1001", "hist", 1, 1901, 5.0, _t(3)),
            ("HK1001 ", "hist", 1, 1900, 9.0, _t(5)),
            ("HK1001", "hist", 2, 1900, None, _t(6)),
        ],
        OBSERVATIONS,
    )


def _sorted(df):
    return df.toPandas().sort_values(["series_code", "entity_id", "year"]).reset_index(drop=True)


def test_latest_versions_rules(spark):
    out = latest_versions(spark.createDataFrame(ROWS, OBSERVATIONS))
    assert_same_rows(_sorted(out), _sorted(_expected(spark)), "latest_versions")


def test_batches_in_any_order_and_again(spark, scratch_dir):
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2, 1, 0]):
        location = tempfile.mkdtemp(prefix="store-", dir=scratch_dir)
        parts = [ROWS[0:4], ROWS[4:7], ROWS[7:]]
        for i in order:
            merge_observations(spark.createDataFrame(parts[i], OBSERVATIONS), location)
        assert_same_rows(_sorted(read_current(spark, location)), _sorted(_expected(spark)), f"order {order}")
        amb = read_ambiguous(spark, location).collect()
        assert [(r["series_code"], r["entity_id"], r["year"]) for r in amb] == [("HK1001", 1, 1902)]


def test_store_equals_one_shot_on_odd_feed(spark, odd, scratch_dir):
    obs = read_table(spark, odd, "observations")
    location = tempfile.mkdtemp(prefix="store-", dir=scratch_dir)
    # publication order split into three batches, merged newest first
    stamps = obs.select(F.percentile_approx("revised_at", [0.33, 0.66]).alias("q")).collect()[0]["q"]
    batches = [
        obs.where(F.col("revised_at") > stamps[1]),
        obs.where((F.col("revised_at") > stamps[0]) & (F.col("revised_at") <= stamps[1])),
        obs.where(F.col("revised_at") <= stamps[0]),
    ]
    for b in batches:
        merge_observations(b, location)
    merge_observations(batches[1], location)
    assert_same_rows(_sorted(read_current(spark, location)), _sorted(latest_versions(obs)), "store")


def test_stream_restart_neither_loses_nor_repeats(spark, sf0001, scratch_dir):
    obs = read_table(spark, sf0001, "observations")
    feed = tempfile.mkdtemp(prefix="feed-", dir=scratch_dir)
    # The feed arrives as files in publication order: write it in four parts.
    ordered = obs.withColumn("_part", F.ntile(4).over(Window.orderBy("revised_at")))
    paths = []
    for part in range(1, 5):
        path = os.path.join(scratch_dir, f"part-{part}")
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    store = tempfile.mkdtemp(prefix="store-", dir=scratch_dir)
    checkpoint = tempfile.mkdtemp(prefix="ckpt-", dir=scratch_dir)

    def land(i):
        src = [f for f in os.listdir(paths[i]) if f.endswith(".parquet")][0]
        os.link(os.path.join(paths[i], src), os.path.join(feed, f"batch-{i}.parquet"))

    land(0)
    land(1)
    q = start_observation_merge(spark, feed, store, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()
    land(2)
    land(3)
    # restart from the checkpoint: only the new files are read
    q = start_observation_merge(spark, feed, store, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.lastProgress is not None
    assert_same_rows(_sorted(read_current(spark, store)), _sorted(latest_versions(obs)), "stream")


def test_stream_job_fills_a_new_store(spark, sf0001):
    from factorpanel.jobs import feeds

    first = feeds.observation_stream_merge(spark, sf0001).count()
    # a rerun resumes from its checkpoint and finds nothing new: same rows
    assert feeds.observation_stream_merge(spark, sf0001).count() == first
    assert first == latest_versions(read_table(spark, sf0001, "observations")).count()
