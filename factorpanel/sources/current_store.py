"""Stored table of current observation values, updated by merging batches.

Spark's Parquet tables have no ``MERGE``, so the table is a log (see :mod:`factorpanel.sources.run_log`):
each merge resolves its batch to one row a key and writes only that, and readers resolve the runs together
(see :mod:`factorpanel.operators.revisions`).  A merge that is stopped part way changes nothing, and a
result that was read before a merge stays valid for the next few.

Ambiguous keys are stored as markers (``ambiguous = true``) so that a later batch with an older
stamp cannot resurrect them, and they are reported by :func:`read_ambiguous`.

Merging the same rows again changes no value, so a batch replayed after a failure (for example by a
restarted stream) is harmless.  A store takes one merge at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from factorpanel.operators.revisions import CURRENT_COLUMNS, KEY, PAYLOAD, VERSION, resolve_versions
from factorpanel.sources import run_log
from factorpanel.sources.schemas import OBSERVATIONS

STATE_SCHEMA = StructType([OBSERVATIONS[c] for c in CURRENT_COLUMNS] + [StructField("ambiguous", BooleanType(), True)])

#: Rows that one task resolves and sorts, on average.
TASK_ROWS = 250_000


def candidate_rows(batch: DataFrame) -> DataFrame:
    """A batch's rows as candidates for the state; rows with a NULL year or stamp are left out."""
    rows = batch.where(F.col("year").isNotNull() & F.col(VERSION).isNotNull())
    return rows.select(*CURRENT_COLUMNS, F.lit(False).alias("ambiguous"))


def resolved_state(rows: DataFrame) -> DataFrame:
    """One row a key from stored states and candidate rows.

    Rows are dealt by key first: most keys have few versions, and combining them in each input split would
    sort the whole split.  The rows are counted for that, so a task needs no more memory when there are more
    of them, and a small batch is written as few files.
    """
    tasks = max(1, math.ceil(rows.count() / TASK_ROWS))
    return resolve_versions(rows.repartition(tasks, *KEY)).select(*STATE_SCHEMA.fieldNames())


def _read_runs(spark: SparkSession, runs: list[run_log.Run], codes: list[str] | None = None) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], STATE_SCHEMA)
    rows = spark.read.schema(STATE_SCHEMA).parquet(*(run.path for run in runs))
    if codes is not None:
        rows = rows.where(F.col("series_code").isin(codes))
    return resolved_state(rows) if len(runs) > 1 else rows


def read_state(spark: SparkSession, location: str, codes: list[str] | None = None) -> DataFrame:
    """The stored state: current rows and ambiguity markers, of the series ``codes`` or all; none before the first merge."""
    return _read_runs(spark, run_log.live_runs(spark, location), codes)


def read_current(spark: SparkSession, location: str) -> DataFrame:
    """Current rows of the store: one per unambiguous key."""
    return read_state(spark, location).where(~F.col("ambiguous")).select(*CURRENT_COLUMNS)


def read_ambiguous(spark: SparkSession, location: str) -> DataFrame:
    """Ambiguous keys of the store with the stamp their different rows share."""
    return read_state(spark, location).where(F.col("ambiguous")).select(*KEY, VERSION)


def _sorted(state: DataFrame) -> DataFrame:
    # In order of the code, a reader of some series can skip the rest.
    return state.sortWithinPartitions(*KEY)


def merge_observations(batch: DataFrame, location: str) -> str:
    """Upsert a batch of observation rows into the store at ``location``; returns the folder of the new rows.

    Rows with a NULL year are left out.  The latest ``revised_at`` wins per key,
    exact repeats count once, and different rows tied at the latest stamp make the
    key ambiguous.
    """
    spark = batch.sparkSession
    return run_log.append(
        _sorted(resolved_state(candidate_rows(batch))), location, lambda runs: _sorted(_read_runs(spark, runs))
    )
