"""Benchmark passages in training documents, found with an FM-index of each stretch of text.

A task indexes its documents a stretch at a time: the words that benchmark phrases use are the
alphabet, suffixes are sorted by doubling prefixes, and a wavelet tree over the word before each
suffix answers rank queries.  Backward search then narrows all phrases down together, one word a
step.  Occurrences are located by walking back to a suffix whose position is kept.  Overlapping
occurrences merge into spans of words to remove.

Only runs of benchmark words that are long enough to hold a phrase enter the index, since
nothing else can match.  Documents aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorpanel.llm.text_arrays import ALPHANUMERIC, TextBlock, find_words, text_blocks, window_hashes, word_hashes

#: Bytes of benchmark text searched in one pass; a larger benchmark takes several.
PASS_BYTES = 16 << 20
#: Distance of the suffix positions that the index keeps.
SAMPLED = 16


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    phrase_words: int = 13,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``items`` and ``contaminated`` to each document.

    Words are runs of letters, digits and characters beyond ASCII, A-Z as a-z.  The phrases are all
    windows of ``phrase_words`` words of an item, or the whole item if it has fewer.  ``spans`` are
    the stretches of words inside occurrences (``first`` and ``end``, exclusive), ``n_hit`` their
    words, and ``items`` the sorted items found.  A document is contaminated if a twentieth of its
    words or more is hit.  NULL, empty and wordless texts and items have no words.  Items without
    an id are searched but not listed.  Existing columns of the same names are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "spans", "items", "contaminated")
    span = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))
    new = [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", span),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
    schema = T.StructType([*docs.schema.fields, *new])
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_passes = size // PASS_BYTES + 1
    for number in range(n_passes):
        part = items.where(F.expr(f"pmod(xxhash64(item, text), {n_passes})") == number).collect()
        phrases = Phrases([x.text for x in part], [x.item for x in part], phrase_words)
        docs = docs.mapInArrow(_searcher(phrases, text, first=number == 0), schema)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, x: total + x["end"] - x["first"])
    return (
        docs.withColumn("items", F.array_sort(F.array_distinct("items")))
        .withColumn("n_hit", hit)
        .withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))
    )


class Phrases:
    """Distinct phrases as rows of word numbers (from 1, the last word at the right), and their items."""

    def __init__(self, texts: list[str | None], items: list[str | None], width: int) -> None:
        hashes, starts, ends, owners, before = [], [], [], [], 0
        for block in text_blocks(pa.array(texts, pa.string())):
            words = find_words(block, ALPHANUMERIC)
            own = word_hashes(block, words, lower=True)
            _, first = window_hashes(own, words, width)
            hashes.append(own)
            starts.append(first + before)
            ends.append(np.minimum(first + width, words.bounds[1:][words.owners[first]]) + before)
            owners.append(words.owners[first] + block.first)
            before += len(own)
        empty = [np.zeros(0, np.int64)]
        words = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        starts, ends, owners = (np.concatenate(x or empty) for x in (starts, ends, owners))
        self.vocabulary, numbers = np.unique(words, return_inverse=True)
        place = ends[:, None] - width + np.arange(width)
        rows = np.where(place >= starts[:, None], np.append(numbers + 1, 0)[np.maximum(place, -1)], 0)
        self.rows, which = np.unique(rows, axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(axis=1)
        order = np.argsort(which, kind="stable")
        self.owners = owners[order]
        self.owner_bounds = np.searchsorted(which[order], np.arange(len(self.rows) + 1))
        self.items = np.array(items, dtype=object)


class WordIndex:
    """FM-index of runs of words.  ``symbols`` has the runs, each followed by a 0."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        breaks = symbols == 0
        # The ends of runs differ from each other, so suffixes are told apart within their run.
        ranks = np.where(breaks, np.cumsum(breaks) - 1, symbols + breaks.sum())
        width = 1
        while True:
            later = np.append(ranks[width:], np.full(min(width, len(ranks)), -1))[: len(ranks)] + 1
            keys = ranks * (len(ranks) + n_symbols + 2) + later
            order = np.argsort(keys, kind="stable")
            new = np.cumsum(np.append(0, np.diff(keys[order]) != 0))
            ranks = np.empty(len(keys), np.int64)
            ranks[order] = new
            width *= 2
            if new[-1] == len(keys) - 1:
                break
        self.before = symbols[order - 1]
        self.first = np.searchsorted(symbols[order], np.arange(n_symbols + 2))
        self.positions = np.where((order % SAMPLED == 0) | (self.before == 0), order, -1)
        self.levels, bits = [], self.before
        for level in reversed(range(int(n_symbols).bit_length())):
            ones = (bits >> level) & 1
            counts = np.append(0, np.cumsum(ones))
            self.levels.append((level, counts, len(bits) - counts[-1]))
            bits = np.concatenate((bits[ones == 0], bits[ones == 1]))
        self.starts = self._descend(np.arange(n_symbols + 1), np.zeros(n_symbols + 1, np.int64))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level, counts, zeros in self.levels:
            ones = counts[places]
            places = np.where((symbols >> level) & 1, zeros + ones, places - ones)
        return places

    def step(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the suffixes begin that have ``symbols`` before the suffixes at ``places``."""
        return self.first[symbols] + self._descend(symbols, places) - self.starts[symbols]

    def search(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases found, and the position of each occurrence."""
        found = np.arange(len(rows))
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.before))
        for column in reversed(range(rows.shape[1])):
            symbols = rows[found, column]
            more = symbols > 0
            low[more], high[more] = self.step(symbols[more], low[more]), self.step(symbols[more], high[more])
            left = low < high
            found, low, high = found[left], low[left], high[left]
        counts = high - low
        places = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        steps = np.zeros(len(places), np.int64)
        while len(open_ := np.flatnonzero(self.positions[places] < 0)):
            places[open_] = self.step(self.before[places[open_]], places[open_])
            steps[open_] += 1
        return np.repeat(found, counts), self.positions[places] + steps


def find_phrases(block: TextBlock, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each text of a block; text, phrase and first word (in the block) of each occurrence."""
    words = find_words(block, ALPHANUMERIC)
    nothing = np.zeros(0, np.int64)
    if not len(phrases.rows) or not len(words.starts):
        return words.bounds, nothing, nothing, nothing
    hashes = word_hashes(block, words, lower=True)
    place = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = np.concatenate(([False], phrases.vocabulary[place] == hashes, [False]))
    owners = words.owners
    new = np.concatenate(([True], owners[1:] != owners[:-1], [True]))
    starts = np.flatnonzero(known[1:] & (~known[:-1] | new))[: len(hashes)]
    ends = np.flatnonzero(known[1:-1] & (~known[2:] | new[1:])) + 1
    long = ends - starts >= phrases.lengths.min()
    starts, sizes = starts[long], (ends - starts)[long]
    if not len(starts):
        return words.bounds, nothing, nothing, nothing
    first = np.cumsum(sizes + 1) - sizes - 1
    origin = np.arange((sizes + 1).sum()) + np.repeat(starts - first, sizes + 1)
    symbols = place[np.minimum(origin, len(place) - 1)] + 1
    symbols[first + sizes] = 0
    phrase, position = WordIndex(symbols, len(phrases.vocabulary)).search(phrases.rows)
    return words.bounds, owners[origin[position]], phrase, origin[position]


def _searcher(phrases: Phrases, text: str, first: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch[text]):
                rows = batch.slice(block.first, block.n_texts)
                yield _search_block(rows, block, phrases, first)

    return run


def _search_block(rows: pa.RecordBatch, block: TextBlock, phrases: Phrases, first: bool) -> pa.RecordBatch:
    bounds, texts, phrase, position = find_phrases(block, phrases)
    cover = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(cover, position, 1)
    np.add.at(cover, position + phrases.lengths[phrase], -1)
    spans, items = {}, {}
    for i, p in set(zip(texts.tolist(), phrase.tolist(), strict=True)):
        own = phrases.owners[phrases.owner_bounds[p] : phrases.owner_bounds[p + 1]]
        items.setdefault(i, set()).update(x for x in phrases.items[own] if x is not None)
    if not first:
        for i, (old, names) in enumerate(zip(rows["spans"].to_pylist(), rows["items"].to_pylist(), strict=True)):
            for x in old:
                cover[bounds[i] + x["first"]] += 1
                cover[bounds[i] + x["end"]] -= 1
            if old:
                items.setdefault(i, set()).update(names)
    hit = np.cumsum(cover[:-1]) > 0
    for i in items.keys() | set(texts.tolist()):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[bounds[i] : bounds[i + 1]], [0])).astype(np.int8)))
        spans[i] = [{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
    every = range(block.n_texts)
    kept = [c for c in rows.schema.names if c not in ("n_words", "spans", "items")]
    span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    return pa.RecordBatch.from_arrays(
        [
            *(rows[c] for c in kept),
            pa.array(np.diff(bounds)),
            pa.array([spans.get(i, []) for i in every], span),
            pa.array([sorted(items.get(i, ())) for i in every], pa.list_(pa.string())),
        ],
        names=[*kept, "n_words", "spans", "items"],
    )
