"""Exact search for the vectors with the highest inner products, by reading sorted lists only.

Every component has a list of the rows, sorted by value.  For a query, each list is read from the
end that adds most to the score.  What has been read of a row is known; what hasn't can add no more
than the place where its list stands, which bounds the row's score.  The leading rows are scored in
full, and reading stops once all but a few others can't reach the best of them any more.  Then only
those few are scored.

Rows and queries are cut into blocks of limited size, and each pair of blocks is one group of work:
memory stays the same whatever the number of vectors, and both tables are sent as seldom as the
block size allows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.llm.spark_tools import saved

#: Rows in a block.
BLOCK_ROWS = 8_192
#: Queries in a block.
BLOCK_QUERIES = 8_192
#: Parts of the lists after which the bounds are looked at; with fewer read, they never decide.
STOPS = (0.5, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 1)
#: Reading stops when no more rows than this can still be among the best.
SETTLED = 512
#: Queries for which the lists are read together.
READ_TOGETHER = 512

_BLOCKS = ["width", "row_block", "query_block"]
_FOUND = "query_id bigint, id bigint, score bigint"
#: Whole numbers below this are exact as doubles.
_EXACT = 1 << 53
_LONG = np.iinfo(np.int64)


def best_matches(
    rows: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows that score highest for each query; ties go to smaller ids.

    A component x counts as floor(scale * x), and the score is the inner product of such integers, cut
    to the range of a bigint.  A row is no match of a query with the same id, nor of one of another
    length.  Rows without an id, and vectors that are NULL or hold NULL or non-finite components, take
    no part.  Exact repeats count once; different vectors that share an id are searched as one query.
    Queries without any match have no row, and empty tables give an empty result.  Other columns are ignored.
    """
    rows, queries = saved(_whole_numbers(rows, key, vector, scale)), saved(_whole_numbers(queries, key, vector, scale))
    row_blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    query_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    # A fixed number of partitions: adaptive execution would join them by size, though the work lies in the pairs.
    partitions = 2 * row_blocks * query_blocks

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")
        df = df.select("id", "vector", F.size("vector").alias("width"), block.alias(own))
        df = df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return df.repartition(partitions, *_BLOCKS)

    left = dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
    right = dealt(queries, "query_block", query_blocks, "row_block", row_blocks)

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if block.num_rows and asked.num_rows:
            lists = SortedLists(*_matrix(block))
            for query_id, ids, scores in lists.best(*_matrix(asked), k):
                found.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["query_id", "id", "score"])

    found = left.groupBy(*_BLOCKS).cogroup(right.groupBy(*_BLOCKS)).applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")


def _whole_numbers(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``(id, vector)`` with the components as whole numbers; unusable rows are left out, repeats count once."""

    def unusable(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    components = F.col(vector).cast("array<double>")
    usable = df.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~F.exists(components, unusable))
    numbers = F.transform(components, lambda x: F.floor(x * float(scale)))
    return usable.select(F.col(key).cast("bigint").alias("id"), numbers.alias("vector")).distinct()


def _matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors, one a row."""
    ids = block["id"].to_numpy()
    numbers = block["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], numbers[order]


class SortedLists:
    """A block's rows, and for each component its values in rising order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.values = vectors.astype(np.float64)
        self.sorted = np.sort(self.values, axis=0)
        self.largest = np.abs(self.values).max(initial=0)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, and ids and scores of the ``k`` best rows, ties to smaller ids.

        Rows with the query's own id don't count.
        """
        exact = self.largest * np.abs(queries.astype(np.float64)).sum(axis=1) < _EXACT
        for place in np.flatnonzero(~exact):  # scores may exceed machine integers
            possible = np.flatnonzero(self.ids != query_ids[place])
            scores = self.vectors[possible].astype(object) @ queries[place].astype(object)
            scores = np.clip(scores, _LONG.min + 1, _LONG.max).astype(np.int64)
            yield self._ranked(query_ids[place], possible, scores, k)
        exact = np.flatnonzero(exact)
        for start in range(0, len(exact), READ_TOGETHER):
            places = exact[start : start + READ_TOGETHER]
            for i, possible in self._read(queries[places].astype(np.float64), query_ids[places], k):
                scores = self.vectors[possible] @ queries[places[i]]
                yield self._ranked(query_ids[places[i]], possible, scores, k)

    def _ranked(self, query_id: int, rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[int, np.ndarray, np.ndarray]:
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return query_id, self.ids[rows[order]], scores[order]

    def _read(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """Read the lists until few rows can be among the best ``k``; gives each query's place and those rows.

        All lists are read to the same depth, so what is known of a row depends only on the end they are
        read from.  One product of matrices then gives the bounds of all rows for many queries.
        """
        n, width = self.values.shape
        few = max(k, SETTLED)
        waiting = np.arange(len(queries))
        if n <= few or not width:
            yield from ((i, np.flatnonzero(self.ids != query_ids[i])) for i in waiting)
            return
        ends = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1)
        for stop in STOPS:
            depth = int(n * stop)
            high, low = self.sorted[n - depth], self.sorted[depth - 1]
            most = np.concatenate([np.maximum(self.values, high), np.minimum(self.values, low)], axis=1)
            left = []
            for i, bounds in zip(waiting, ends[waiting] @ most.T, strict=True):
                bounds[self.ids == query_ids[i]] = -np.inf
                leading = np.argpartition(bounds, n - few)[n - few :]
                leading = leading[bounds[leading] > -np.inf]
                scores = self.values[leading] @ queries[i]
                enough = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -_EXACT
                possible = np.flatnonzero(bounds >= enough)
                if len(possible) <= few or stop == STOPS[-1]:
                    yield i, possible
                else:
                    left.append(i)
            waiting = np.array(left, dtype=np.int64)
            if not len(waiting):
                return
