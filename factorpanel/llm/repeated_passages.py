"""Passages that repeat across documents, found by equal runs of words and by similar sentences.

Equal runs are found whatever the punctuation: of the hashes of all word windows, those are kept that
are the lowest among their neighbours.  The words alone decide which, so copies of a passage keep the
same ones wherever they stand, and a copied run of over 50 words always holds enough of them.

Passages with small changes are found by their sentences.  Texts are cut at line ends and at the ends
of sentences, and equal pieces collapse into one.  Two similar sentences always share one of the lowest
hashes of their five-word shingles, so sentences need only be compared with those that have one of these
in common.  Pairs are verified by the exact Jaccard index, and links give components.  Neighbouring
pieces that stand in other documents too make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.llm.components import connected_components
from factorpanel.llm.near_duplicates import unconnected_pairs
from factorpanel.llm.spark_tools import broadcast_if_small, saved
from factorpanel.llm.text_arrays import Words, find_words, mix, text_blocks, window_hashes, word_hashes

SHINGLE_WORDS = 5
#: Words in neighbouring repeated pieces that make a passage.
PASSAGE_WORDS = 25
#: Words of a window, and neighbouring windows of which the lowest is kept.  Kept windows leave no gap,
#: and in a run of n words that stands elsewhere too they cover all but 12 words at either end, so at
#: least 27 words if n is over 50.
WINDOW_WORDS = 13

#: ``next`` is the place from which on a piece counts as a neighbour.
_PLACE = "id bigint, first int, end int, next int, sentence boolean, piece bigint"


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row for each passage of a document that stands in other documents as well.

    Every run of over 50 words that stands in another document too is part of a passage, but for up to 12
    words at either end that aren't whole sentences.

    Columns: ``key``, ``first`` and ``end`` (words of the text, end exclusive), ``n_words`` (words in
    repeated pieces), ``passage`` (the smallest class of its sentences, or of its windows if it has no whole
    sentence) and ``removed`` (false where all its pieces occur here first, by smallest key).  NULL, empty
    and short texts have no passages, nor have rows without a key.  Rows that repeat a key count as one
    document.  An empty table gives an empty result.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    pieces = docs.mapInArrow(lambda batches: _pieces(batches, percent), f"{_PLACE}, keys array<bigint>")
    kinds = pieces.groupBy("piece").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.first("keys").alias("keys"))
    kinds = saved(kinds)
    classes = _similar_classes(docs, kinds, percent)
    thin = kinds.select("piece", "low", "high")
    grouped = thin.join(classes, "piece").groupBy("class").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    near = classes.join(grouped, "class").select("piece", "class", "low", "high")
    exact = thin.where("low < high").join(classes, "piece", "left_anti").withColumn("class", F.col("piece"))
    windows = docs.mapInArrow(_windows, _PLACE).groupBy("piece").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    exact = exact.unionByName(windows.where("low < high").withColumn("class", F.col("piece")))
    repeated = saved(exact.unionByName(near.where("low < high")).select("piece", "class", "low"))
    found = docs.mapInArrow(_all_pieces, _PLACE).join(broadcast_if_small(repeated), "piece")
    return _joined(found).withColumnRenamed("id", key)


def _joined(found: DataFrame) -> DataFrame:
    """Passages made of repeated pieces that overlap or have at most short sentences between them."""
    order = Window.partitionBy("id").orderBy("first", "end", "piece")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumns({"covered": F.max("end").over(before), "reached": F.max("next").over(before)})
    begins = F.coalesce(F.col("first") > F.col("reached"), F.lit(True)).cast("int")
    new = F.greatest(F.col("end") - F.greatest("first", F.coalesce("covered", F.lit(0))), F.lit(0))
    passages = found.withColumns({"run": F.sum(begins).over(order), "new": new}).groupBy("id", "run").agg(
        F.min("first").alias("first"),
        F.max("end").alias("end"),
        F.sum("new").alias("n_words"),
        F.coalesce(F.min(F.when(F.col("sentence"), F.col("class"))), F.min("class")).alias("passage"),
        F.max(F.col("low") < F.col("id")).alias("removed"),
    )
    return passages.where(F.col("n_words") >= PASSAGE_WORDS).drop("run")


def _similar_classes(docs: DataFrame, kinds: DataFrame, percent: int) -> DataFrame:
    """``class``: the component of each piece that is similar to another one.

    The pieces under a key are first compared with its smallest and largest piece, which joins most of
    them.  Those that aren't connected by then are matched by the rarest of all their shingles.
    """
    keys = kinds.select("piece", F.explode("keys").alias("key"))
    ends = keys.groupBy("key").agg(F.min("piece").alias("a"), F.max("piece").alias("b")).where("a < b")
    shared = saved(keys.join(ends, "key"))
    wanted = saved(shared.select("piece").distinct())
    sets = docs.mapInArrow(lambda batches: _pieces(batches, percent, shingles=True), "piece bigint, shingles array<bigint>")
    sets = saved(sets.join(broadcast_if_small(wanted), "piece", "left_semi").groupBy("piece").agg(F.first("shingles").alias("s")))

    def alike(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.select(F.col("piece").alias("a"), F.col("s").alias("s_a")), "a")
        both = both.join(sets.select(F.col("piece").alias("b"), F.col("s").alias("s_b")), "b")
        common = F.size(F.array_intersect("s_a", "s_b"))
        return both.where((100 + percent) * common >= percent * (F.size("s_a") + F.size("s_b"))).select("a", "b")

    pairs = shared.select("piece", F.explode(F.array("a", "b")).alias("other")).where("piece <> other")
    links = saved(alike(pairs.select(F.least("piece", "other").alias("a"), F.greatest("piece", "other").alias("b")).distinct()))
    components = saved(connected_components(links)).select(F.col("id").alias("piece"), "component")
    members = shared.select("key", "piece").join(components, "piece", "left")
    members = members.withColumn("component", F.coalesce("component", "piece"))
    mixed = members.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    ids = saved(members.join(mixed, "key", "left_semi").select(F.col("piece").alias("id"), "component").distinct())
    if not ids.isEmpty():
        rest = sets.select(F.col("piece").alias("id"), F.col("s").alias("shingles"), F.size("s").alias("n"))
        rest = rest.join(broadcast_if_small(ids.select("id")), "id", "left_semi")
        rest = rest.withColumn("least", F.expr(f"(n * {percent} + 99) div 100"))
        new = saved(alike(unconnected_pairs(rest, ids, percent).select("a", "b")))
        components = saved(connected_components(links.unionByName(new))).select(F.col("id").alias("piece"), "component")
    return components.withColumnRenamed("component", "class")


def _pieces(batches: Iterator[pa.RecordBatch], percent: int, shingles: bool = False) -> Iterator[pa.RecordBatch]:
    """Sentences of :data:`SHINGLE_WORDS` words or more: their place in the text, hash and keys, or shingles.

    Of two sets with n distinct shingles and the wanted similarity, each shares ``percent`` of n.  So the
    lowest shingle that they share is among the lowest of either: all but that number of them, and one.
    """
    for batch in batches:
        for block in text_blocks(batch["text"]):
            words = find_words(block)
            if not len(words.starts):
                continue
            lines = np.append(0, np.cumsum(block.data == ord("\n")))
            stops = np.isin(block.data[words.ends - 1], list(b".!?"))
            stops[:-1] |= lines[words.starts[1:]] > lines[words.ends[:-1]]
            owners = words.owners
            stops[words.bounds[1:][words.counts > 0] - 1] = True
            bounds = np.append(0, np.flatnonzero(stops) + 1)
            hashes = word_hashes(block, words, lower=True)
            long = np.flatnonzero(np.diff(bounds) >= SHINGLE_WORDS)
            if not len(long):
                continue
            first, end = bounds[long], bounds[long + 1]
            inside = np.repeat(np.diff(bounds) >= SHINGLE_WORDS, np.diff(bounds))
            sizes = end - first
            own = Words(words.starts[inside], words.ends[inside], np.append(0, np.cumsum(sizes)))
            hashes = hashes[inside]
            place = np.arange(len(hashes)) - np.repeat(own.bounds[:-1], sizes)
            pieces = np.add.reduceat(mix(hashes ^ mix(place.astype(np.uint64))), own.bounds[:-1]).view(np.int64)
            windows, starts = window_hashes(hashes, own, SHINGLE_WORDS)
            owner = np.repeat(np.arange(len(sizes)), sizes)[starts]
            order = np.lexsort((windows, owner))
            windows, owner = windows[order], owner[order]
            new = np.append(True, (windows[1:] != windows[:-1]) | (owner[1:] != owner[:-1]))
            windows, owner = windows[new], owner[new]
            edges = np.searchsorted(owner, np.arange(len(sizes) + 1))
            if shingles:
                sets = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(windows.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(pieces), sets], names=["piece", "shingles"])
                continue
            counts = np.diff(edges)
            n_keys = counts - (counts * percent + 99) // 100 + 1
            keys = windows[np.arange(len(windows)) - edges[owner] < n_keys[owner]]
            text = owners[first]
            after = np.append(first[1:], words.bounds[-1])
            after = np.minimum(after, words.bounds[text + 1])
            places = _place_columns(batch, block, words, text, (first, end, after), pieces, sentence=True)
            ends = pa.array(np.append(0, np.cumsum(n_keys)), pa.int32())
            places.append(pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64))))
            yield pa.RecordBatch.from_arrays(places, names=["id", "first", "end", "next", "sentence", "piece", "keys"])


def _place_columns(batch, block, words, text, places, pieces, sentence) -> list[pa.Array]:
    """The columns of :data:`_PLACE`; ``places`` count the words of the block."""
    return [
        batch["id"].slice(block.first, block.n_texts).take(pa.array(text)),
        *(pa.array((x - words.bounds[text]).astype(np.int32)) for x in places),
        pa.array(np.full(len(text), sentence)),
        pa.array(pieces),
    ]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of :data:`WINDOW_WORDS` words whose hash is the lowest of as many neighbouring windows."""
    for batch in batches:
        for block in text_blocks(batch["text"]):
            words = find_words(block)
            values, starts = window_hashes(word_hashes(block, words, lower=True), words, WINDOW_WORDS)
            if len(values) < WINDOW_WORDS:
                continue
            owners = words.owners[starts]
            lowest = sliding_window_view(values, WINDOW_WORDS).min(axis=1)
            lowest = np.where(owners[WINDOW_WORDS - 1 :] == owners[: 1 - WINDOW_WORDS], lowest, np.uint64(0))
            around = np.pad(lowest, WINDOW_WORDS - 1)
            kept = np.flatnonzero(sliding_window_view(around, WINDOW_WORDS).max(axis=1) == values)
            first, hashes = starts[kept], values[kept].view(np.int64)
            end = first + WINDOW_WORDS
            places = _place_columns(batch, block, words, owners[kept], (first, end, end), hashes, sentence=False)
            yield pa.RecordBatch.from_arrays(places, names=["id", "first", "end", "next", "sentence", "piece"])


def _all_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (x.drop_columns(["keys"]) for x in _pieces([batch], 100))
        yield from _windows([batch])
