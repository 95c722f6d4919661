"""Loading raw feeds into stored tables, and the registry of wide-table series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.operators.align import columns_as_rows, find_columns
from factorpanel.session import stored_location
from factorpanel.sources.schemas import OBSERVATIONS
from factorpanel.sources.tables import publish

RAW_COLUMNS = ["series_code", "entity_id", "year", "value", "revised_at"]


def ingest_sources(
    spark: SparkSession,
    sources: Mapping[str, tuple[str, Sequence[str]]],
    database: str = "raw",
) -> dict[str, DataFrame]:
    """Store each source ``{name: (path, columns)}`` as ``<database>.<name>``, keeping the listed columns in order.

    Each source is one scan-and-write job without a shuffle; a rerun replaces the
    tables with the same content.  Returns the stored tables by name.
    """
    out = {}
    for name, (path, columns) in sources.items():
        out[name] = publish(spark.read.parquet(path).select(*columns), f"{database}.{name}", "table")
    return out


def ingest_long_sources(
    observations: DataFrame,
    sources: Sequence[str] = ("hist", "census"),
    database: str = "raw",
) -> DataFrame:
    """Store ``<database>.<source>`` per source value, rows copied unchanged, and return them.

    One scan writes all sources at once, partitioned by ``source``, replacing earlier
    content and any earlier table of these names; each partition folder is then registered as table
    ``<database>.<source>`` with the columns series_code, entity_id, year, value,
    revised_at.  A rerun, also after a stop part way, rewrites the same files and
    registrations.  Returns ``(source, *columns)`` of all stored rows.
    """
    spark = observations.sparkSession
    location = stored_location(spark, f"{database}.db", "_by_source")
    wanted = observations.where(F.col("source").isin(list(sources))).select("source", *RAW_COLUMNS)
    wanted.write.mode("overwrite").partitionBy("source").parquet(location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    schema = ", ".join(f"`{c}` {OBSERVATIONS[c].dataType.simpleString()}" for c in RAW_COLUMNS)
    stored = []
    for source in sources:
        name = f"`{database}`.`{source}`"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        path = f"{location}/source={source}"
        spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet LOCATION '{path}'")
        stored.append(spark.table(name).select(F.lit(source).alias("source"), *RAW_COLUMNS))
    out = stored[0]
    for s in stored[1:]:
        out = out.unionByName(s)
    return out


def registry_unpivot(
    tables: Mapping[str, DataFrame],
    registry: DataFrame,
    keys: Sequence[str] = ("entity_id",),
    period: str = "year",
) -> DataFrame:
    """One long table of every registered raw numeric column of the wide tables.

    Registry rows with ``raw`` true and a unit other than ``text`` select columns;
    matching is on table and column name, never on the series id.  Every row of the
    named table is kept as stored, once for each entry that names the column.  Columns:
    series_id, table_name, column_name, *keys, period, value, raw, description.
    """
    selected = registry.where(F.col("raw") & (F.col("unit") != F.lit("text")))
    columns, missing = find_columns(selected, tables)
    if missing:
        raise ValueError("registered columns not found: " + ", ".join(missing))
    entries = selected.select("series_id", "table_name", "column_name", "raw", "description")
    values = columns_as_rows(tables, columns, keys, period).join(entries, ["table_name", "column_name"])
    return values.select("series_id", "table_name", "column_name", *keys, period, "value", "raw", "description")


def publish_unchanged(tables: Mapping[str, DataFrame], database: str = "supporting") -> dict[str, DataFrame]:
    """Store each input table unchanged as ``<database>.<name>`` and return the stored tables."""
    return {name: publish(df, f"{database}.{name}", "table") for name, df in tables.items()}
