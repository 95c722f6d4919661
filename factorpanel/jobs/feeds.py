"""Jobs that load, merge, publish and test the raw feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.jobs import common
from factorpanel.operators import conform
from factorpanel.session import checkpoint_dir, source_tag, stored_location, stream_checkpoint_location
from factorpanel.sources import current_store
from factorpanel.sources import ingest as ingest_sources
from factorpanel.sources.tables import publish, table_path
from factorpanel.streaming.observations import start_observation_merge


def ingest_long_sources(spark: SparkSession, root: str) -> DataFrame:
    """Store ``raw.hist`` and ``raw.census`` from the feed, unchanged, and return their rows."""
    return ingest_sources.ingest_long_sources(common.table(spark, root, "observations"))


def _store_for(spark: SparkSession, root: str, kind: str) -> str:
    # One store per input feed, so reruns over the same feed merge into the same table.
    return stored_location(spark, kind, source_tag(table_path(root, "observations")))


def observation_revision_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into the stored table of current values and return the current rows.

    Rerunning over the same feed merges the same rows again, which changes nothing;
    rows added to the feed later update the table.
    """
    location = _store_for(spark, root, "observations_current")
    current_store.merge_observations(common.table(spark, root, "observations"), location)
    # ambiguous keys are reported as a view next to the current rows
    publish(current_store.read_ambiguous(spark, location), "observations_ambiguous", "view")
    return current_store.read_current(spark, location)


def publish_current_observations(spark: SparkSession, root: str) -> DataFrame:
    """Store the current value of every series, entity and year as ``current_observations``, and read it back by name.

    The table holds the current rows of the feed and nothing else; running again replaces it whole.
    """
    publish(common.current_observations(spark, root), "current_observations", "table")
    return spark.table("current_observations")


def conformed_feed_run(spark: SparkSession, root: str, database: str = "conformed") -> DataFrame:
    """Store the feed's current values under repaired codes, and what can't be used with a reason.

    Writes ``<database>.observations`` and ``<database>.quarantine``, and returns the first.
    """
    feed = common.table(spark, root, "observations")
    publish(conform.quarantined_observations(feed), f"{database}.quarantine", "table")
    return publish(conform.conform_observations(feed), f"{database}.observations", "table")


def observation_ambiguous_keys(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into the current-value store and return the keys it reports as ambiguous.

    A key is ambiguous when different rows share its latest ``revised_at``; the store
    keeps it out of the current table until a later version arrives.  Columns:
    series_code, entity_id, year, revised_at (the shared stamp).
    """
    location = _store_for(spark, root, "observations_current")
    current_store.merge_observations(common.table(spark, root, "observations"), location)
    return current_store.read_ambiguous(spark, location)


def observation_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed as a stream to the stored table of current values and return its rows.

    The stream processes all files present and stops; its checkpoint lets the next
    run continue with files that arrived since.
    """
    feed = table_path(root, "observations")
    tag = source_tag(feed)
    location = stored_location(spark, "observations_streamed", tag)
    query = start_observation_merge(spark, feed, location, stream_checkpoint_location(feed, location))
    query.awaitTermination()
    return current_store.read_current(spark, location)


def supporting_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish capital components and value productivity unchanged; return value productivity."""
    stored = ingest_sources.publish_unchanged(
        {
            "capital_components": common.table(spark, root, "capital_components"),
            "value_productivity": common.table(spark, root, "value_productivity"),
        }
    )
    return stored["value_productivity"]


_RESULT_COLUMNS = ["test", "table_name", "column_name", "source", "failures"]

# The declared data tests: per wide table, the columns tested for NULLs; every one of
# these tables is also tested for unique (entity_id, year).
_WIDE_TESTS = [
    ("capital_additions", ["year", "annual_increase_1880usd_musd"]),
    ("employment", ["year"]),
    ("output_index", ["year"]),
]
_OBS_KEY = ["series_code", "entity_id", "year"]


def _result(test: str, table: str, columns: str, source, failures) -> Column:
    return F.struct(
        F.lit(test).alias("test"),
        F.lit(table).alias("table_name"),
        F.lit(columns).alias("column_name"),
        F.lit(source).cast("string").alias("source"),
        failures.cast("bigint").alias("failures"),
    )


def data_tests_run(spark: SparkSession, root: str, database: str = "data_tests") -> DataFrame:
    """Run the nine declared data tests; one row per test with its number of failures.

    Each wide table is read once: one aggregation per (entity_id, year) counts rows and
    NULLs (NULL years form their own group), and every test on that table is answered
    from it.  The observation tests group by (source, series_code, entity_id, year), NULL
    years included.  The grouped counts are checkpointed, so the results and the stored
    list of offending keys (``<database>.offenders``: test and key as JSON) come from one
    pass over the inputs.  The tests are independent aggregations; none stops another.
    """
    checkpoint_dir(spark)
    groups = []
    for table, null_cols in _WIDE_TESTS:
        df = common.table(spark, root, table)
        nulls = [c for c in null_cols if c != "year"]
        grouped = df.groupBy("entity_id", "year").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in nulls],
        )
        groups.append((table, null_cols, nulls, grouped.checkpoint(eager=True)))
    obs_dups = (
        common.table(spark, root, "observations")
        .groupBy("source", *_OBS_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .checkpoint(eager=True)
    )
    results = []
    offenders = []
    for table, null_cols, nulls, g in groups:
        year_null = F.col("year").isNull()
        duplicated = F.col("year").isNotNull() & (F.col("n") > 1)
        tests = [
            _result("not_null", table, "year", None, F.coalesce(F.sum(F.when(year_null, F.col("n"))), F.lit(0))),
            *[_result("not_null", table, c, None, F.coalesce(F.sum(f"_null_{c}"), F.lit(0))) for c in nulls],
            _result("unique", table, "entity_id,year", None, F.count_if(duplicated)),
        ]
        results.append(g.agg(F.array(*tests).alias("_r")).select(F.inline("_r")))
        offenders.append(g.where(year_null).select(F.lit(f"not_null:{table}:year").alias("test"), F.to_json(F.struct("entity_id", "year", "n")).alias("offending")))
        for c in nulls:
            offenders.append(
                g.where(F.col(f"_null_{c}") > 0).select(
                    F.lit(f"not_null:{table}:{c}").alias("test"),
                    F.to_json(F.struct("entity_id", "year", F.col(f"_null_{c}").alias("n"))).alias("offending"),
                )
            )
        offenders.append(g.where(duplicated).select(F.lit(f"unique:{table}:entity_id,year").alias("test"), F.to_json(F.struct("entity_id", "year", "n")).alias("offending")))
    per_source = obs_dups.agg(
        F.array(
            *[_result("unique", "observations", ",".join(_OBS_KEY), source, F.count_if(F.col("source") == source)) for source in ("hist", "census")]
        ).alias("_r")
    ).select(F.inline("_r"))
    results.append(per_source)
    for source in ("hist", "census"):
        offenders.append(
            obs_dups.where(F.col("source") == source).select(
                F.lit(f"unique:observations:{','.join(_OBS_KEY)}:{source}").alias("test"),
                F.to_json(F.struct(*_OBS_KEY, "n")).alias("offending"),
            )
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    listed = offenders[0]
    for o in offenders[1:]:
        listed = listed.unionByName(o)
    publish(listed, f"{database}.offenders", "table")
    return publish(out.select(*_RESULT_COLUMNS), f"{database}.results", "table")
