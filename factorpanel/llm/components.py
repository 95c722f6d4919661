"""Connected components of a distributed edge table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.spark_tools import saved

#: Links that one task can take: some tens of megabytes.
FEW_LINKS = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link.

    ``links`` has two bigint columns, ``a`` and ``b``; loops, repeats and NULLs are ignored.
    Returns ``id`` and ``component``.  Alternates two steps: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Both keep the components
    and shorten the paths until every node points at its smallest one, in about as many
    rounds as the longest path has binary digits.  Only a row count and a checksum reach
    the driver.  A table of at most :data:`FEW_LINKS` links is solved by one task instead,
    which takes a fraction of the time.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    if edges.count() <= FEW_LINKS:
        return edges.coalesce(1).mapInArrow(_merge, "id bigint, component bigint")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = (
            both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        down = edges.join(lowest, "a")
        edges = saved(
            down.where("b <> low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b")))
            .distinct()
        )
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union of the nodes of all links, the smallest node on top."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    nodes = list(above)
    tops = pa.array([top(node) for node in nodes], pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), tops], names=["id", "component"])


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
