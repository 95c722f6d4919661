"""Shards that each hold the same mixture of sources.

Rows are shuffled within their source and ranked.  A row's rank as a fraction of its source's
rows says how far into the corpus it belongs.  In that order the sources interleave in
proportion, so every stretch, and every shard cut from it, has the mixture of the whole.

Ranks are counted in ranges of the order, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.llm.spark_tools import broadcast_if_small, fresh_name, saved

#: Rows that are ranked together, about.
RANGE_ROWS = 20_000


def interleaved_shards(docs: DataFrame, n_shards: int = 8, source: str = "source", seed: int = 1) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, from 0 without gaps).

    Shards differ by one row at most.  The same rows get the same places in any order and
    partitioning; rows that are equal in all columns are interchangeable.  Rows without a source
    form one.  An empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    row, place = fresh_name(docs, "row"), fresh_name(docs, "place")
    docs = docs.withColumn(row, F.xxhash64(F.lit(seed), *docs.columns))
    rows = saved(docs.select(F.col(row).alias("row"), F.xxhash64(source, F.col(source).isNull()).alias("source")))
    counts = saved(rows.groupBy("source").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = rows.join(broadcast_if_small(counts), "source")
    part = (F.col("row") / F.lit(2.0**64) + 0.5) * F.ceil(F.col("n") / RANGE_ROWS)
    ranked = _ranked(rows.withColumn("range", F.floor(part)), ["source"], ["row"])
    depth = (F.col("rank") + 0.5) / F.col("n")
    ranked = ranked.select("row", "source", depth.alias("depth"))
    ranked = ranked.withColumn("range", F.floor(F.col("depth") * (total // RANGE_ROWS + 1)))
    ranked = _ranked(ranked, [], ["depth", "source", "row"])
    shard = F.expr(f"rank * {n_shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    placed = ranked.withColumn("shard", shard).withColumn("slot", F.col("rank") - first)
    places = placed.groupBy(F.col("row").alias(row)).agg(
        F.array_sort(F.collect_list(F.struct(F.col("shard").cast("int").alias("shard"), "slot"))).alias(place)
    )
    same = F.row_number().over(Window.partitionBy(row).orderBy(row))
    docs = docs.withColumn("slot", same).join(places, row)
    docs = docs.withColumn(place, F.element_at(place, F.col("slot").cast("int"))).drop(row)
    return docs.select(*(c for c in docs.columns if c not in (place, "slot")), f"{place}.shard", f"{place}.slot")


def _ranked(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add ``rank`` (from 0) within ``groups`` by ``order``; ``range`` rises with the order."""
    rows = saved(rows)
    before = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*groups, "range").agg(F.count("*").alias("rows"))
    sizes = saved(sizes.select(*groups, "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy(*groups, "range").orderBy(*order))
    return (
        rows.withColumn("place", place)
        .join(broadcast_if_small(sizes), [*groups, "range"])
        .withColumn("rank", F.col("before") + F.col("place") - 1)
        .drop("before", "place", "range")
    )
