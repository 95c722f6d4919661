"""Latest published version of every series value.

A feed delivers values keyed by ``(series_code, entity_id, year)`` and republishes
them with later ``revised_at`` stamps.  The current table keeps, per key, the row
with the latest stamp.  Exact repeated rows count once.  If two different rows share
the latest stamp the key is ambiguous: it is reported, not stored.

Resolution is a single aggregation per key.  Rows are dealt by key first, since most keys
have few versions and sorting an input split to combine them would take a task's memory:

* ``hi``  = max over ``(t, ambiguous, source, value)`` -- at the latest stamp, the
  largest payload, and whether a stored ambiguity marker sits at that stamp;
* ``lo``  = min over ``(-t, source, value)`` -- at the latest stamp, the smallest
  payload.

The key resolves to one row when ``hi`` carries no marker and both payloads are
equal; otherwise it is ambiguous at that stamp.  Because max and min are
associative, resolving batches one after another, in any order, or the same batch
twice gives the same result as resolving all rows at once, provided ambiguous keys
are carried along as markers (rows with ``ambiguous = true``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.session import dealt_by

KEY = ("series_code", "entity_id", "year")
VERSION = "revised_at"
PAYLOAD = ("source", "value")
CURRENT_COLUMNS = ("series_code", "source", "entity_id", "year", "value", "revised_at")


def version_micros(col: str = VERSION) -> Column:
    """Microseconds since 1970 of a ``timestamp_ntz`` stamp, independent of the session time zone."""
    # Built from the stamp's own fields: differences of stamps go through the session time
    # zone, where an hour can be missing or repeat.
    days = F.unix_date(F.col(col).cast("date")).cast("bigint")
    minutes = (days * 24 + F.hour(col)) * 60 + F.minute(col)
    seconds = F.extract(F.lit("SECOND"), F.col(col))
    return minutes * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def resolve_versions(
    rows: DataFrame,
    key: Sequence[str] = KEY,
    payload: Sequence[str] = PAYLOAD,
    version: str = VERSION,
) -> DataFrame:
    """Resolve candidate rows to one outcome per key.

    ``rows`` holds the key, payload and version columns and optionally a boolean
    ``ambiguous`` marker column.  NULL versions never win.  The result has the key,
    the payload, the version and ``ambiguous``; payload columns are NULL on
    ambiguous keys.
    """
    marker = F.col("ambiguous") if "ambiguous" in rows.columns else F.lit(False)
    t = version_micros(version)
    prepared = rows.where(F.col(version).isNotNull()).select(
        *key,
        F.struct(t.alias("t"), marker.cast("boolean").alias("m"), *[F.col(c) for c in payload]).alias("_hi"),
        F.struct((-t).alias("t"), *[F.col(c) for c in payload]).alias("_lo"),
        F.col(version),
    )
    agg = prepared.groupBy(*key).agg(
        F.max("_hi").alias("_hi"), F.min("_lo").alias("_lo"), F.max(version).alias(version)
    )
    same = F.lit(True)
    for c in payload:
        same = same & F.col(f"_hi.{c}").eqNullSafe(F.col(f"_lo.{c}"))
    ambiguous = F.col("_hi.m") | ~same
    return agg.select(
        *key,
        *[F.when(~ambiguous, F.col(f"_hi.{c}")).alias(c) for c in payload],
        F.col(version),
        ambiguous.alias("ambiguous"),
    )


def latest_versions(observations: DataFrame) -> DataFrame:
    """Current observations: per key, the row with the latest ``revised_at``.

    NULL years are left out; ambiguous keys are left out.  Codes are compared as
    stored.  Columns: series_code, source, entity_id, year, value, revised_at.
    """
    rows = observations.where(F.col("year").isNotNull()).select(*KEY, *PAYLOAD, VERSION)
    resolved = resolve_versions(dealt_by(rows, *KEY))
    return resolved.where(~F.col("ambiguous")).select(*CURRENT_COLUMNS)


def ambiguous_versions(observations: DataFrame) -> DataFrame:
    """Keys whose latest ``revised_at`` is shared by different rows, with that stamp."""
    rows = observations.where(F.col("year").isNotNull()).select(*KEY, *PAYLOAD, VERSION)
    return resolve_versions(dealt_by(rows, *KEY)).where(F.col("ambiguous")).select(*KEY, VERSION)


def vintage_versions(observations: DataFrame, vintages: Sequence[int]) -> DataFrame:
    """Current observations as they stood at the start of each year in ``vintages``, in one scan.

    A vintage knows the rows published before it.  Each row is put to the first vintage that knows it and
    resolved there.  All rows that a later vintage adds are later versions, so a key's outcome, a value or
    an ambiguity, lasts until the next vintage that has rows of that key.  Columns: vintage and those of
    :func:`latest_versions`.
    """
    years = F.array(*(F.lit(v) for v in sorted(set(vintages))))
    published = F.year(F.col(VERSION).cast("date"))
    first = F.array_min(F.filter(years, lambda v: v > published)).alias("_from")
    rows = observations.where(F.col("year").isNotNull() & F.col(VERSION).isNotNull()).select(*KEY, *PAYLOAD, VERSION, first)
    resolved = resolve_versions(dealt_by(rows.where(F.col("_from").isNotNull()), *KEY), (*KEY, "_from"))
    until = F.lead("_from").over(Window.partitionBy(*KEY).orderBy("_from"))
    lasting = resolved.withColumn("_until", until).where(~F.col("ambiguous"))
    known = F.filter(years, lambda v: (v >= F.col("_from")) & (F.col("_until").isNull() | (v < F.col("_until"))))
    return lasting.select(F.explode(known).alias("vintage"), *CURRENT_COLUMNS)
