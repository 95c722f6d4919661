"""Phrases whose words stand together more often than they would alone, by dynamic itemset counting.

The corpus is dealt into shards, which are scanned in turn, over and over.  At first only words are
counted.  As soon as both phrases that overlap to a longer one have reached the threshold, the longer
one is counted too, from the next shard on and for one full cycle.  Different lengths are thus counted
in the same scan, and phrases that can't be frequent are not counted at all.  The scans end when
every phrase has completed its cycle.

Counts are kept in hashed counters, a fixed number of one byte each, and the tasks get a bitmap of those
that have reached the threshold.  A phrase is due in a scan if all phrases and words in it are marked now, but
weren't a cycle ago.  Phrases that share a counter can only seem too frequent, so none is missed.

The counters of a large corpus fill up, and then mark many rare phrases.  So the marked phrases are counted
once more by long hashes, which are dealt out to tasks, and only those that are frequent by these are counted
by their words in a last scan.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.llm.spark_tools import saved
from factorpanel.llm.text_arrays import TextBlock, Words, byte_class, find_words, mix, text_blocks, word_hashes
from factorpanel.session import checkpoint_dir

#: Parts of the corpus that are scanned in turn.
SHARDS = 3
#: Number of counters; one half is for the longest phrases. With fewer, more phrases are counted without need.
COUNTERS = 1 << 25
#: Counters that are added up together.
PART = 1 << 15
#: Bits of the long hashes: the first ones deal them out, the others are passed on.
DEALT_BITS, PLACE_BITS = 10, 32
#: Bits of the last bitmap for each frequent phrase, at least.
BITS_A_PHRASE = 16
#: Hashes that a task holds before it adds up their counts.
HELD_HASHES = 1 << 22
#: Bytes of text of one task of the last scans. A phrase is passed on once by each task, so they are large.
TASK_BYTES = 64 << 20
#: Bytes of text in which a task counts phrases before it passes them on.
COUNTED_BYTES = 4 << 20

_BREAKS = b".,;:!?\n\v\f\r"
_WORD = byte_class(b" \t" + _BREAKS)
_BREAK = ~byte_class(_BREAKS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_STEP = np.uint64(0xD1342543DE82EF95)
_FULL = np.iinfo(np.uint8).max

_COUNTED = "part int, places binary, times binary"
_PHRASES = "lang string, phrase string, length int, times bigint"


def mine_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_words: int = 3,
    least: int = 10,
    covered_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to ``max_words`` words.

    A-Z count as a-z.  Words end at spaces and tabs, and no phrase goes beyond one of ``.,;:!?`` or a line
    break.  ``a`` is how often a phrase occurs, ``least`` times at least.  It can be cut into a first part,
    which occurs ``l`` times, and a rest, which occurs ``r`` times; ``score`` is 1,000,000 * a * a / (l * r),
    rounded down, at the cut where it is lowest (the first of equal ones).  ``n`` counts the language's words.
    A phrase is left out if a longer one of those counted holds it and occurs ``covered_percent`` of ``a``
    times or more.  Ties in score go to the more frequent phrase, then to the smaller one by its bytes.

    A NULL language counts as ``und``.  NULL and empty texts have no words.  Repeated rows all count, texts
    are read whole, an empty table gives an empty result, and other columns are ignored.
    """
    counts = phrase_counts(docs, text, lang, max_words, least)
    sizes = counts.where("length = 0").select("lang", F.col("a").alias("n"))
    frequent = counts.where(f"length > 0 AND a >= {least}")

    phrases = frequent.where("length > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")).select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.col("length")), " ").alias("rest"),
    )
    firsts = frequent.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rests = frequent.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    cuts = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"])
    # Products of counts can exceed 64 bits.
    exact = "CAST({0} AS decimal(15,0)) * CAST({1} AS decimal(15,0))"
    cuts = cuts.withColumn("score", F.expr(f"({exact.format('a', 'a')} * 1000000BD) div ({exact.format('l', 'r')})"))
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("x"))

    # The most frequent longer phrase around each phrase.
    inner = phrases.where("length > 2").select(
        "lang", F.col("a").alias("around"), "words", "length", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size")
    )
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("start"))
    inner = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("phrase")).agg(
        F.max("around").alias("around")
    )
    scored = lowest.join(inner, ["lang", "phrase"], "left").select("lang", "phrase", "x.*", "around")
    scored = scored.where(F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a")))

    # Each part of a language gives its best first, so that no task ranks all phrases of a large one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    scored = scored.withColumn("part", F.pmod(F.hash("phrase"), F.lit(64)))
    for groups in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= top)
    return scored.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = 3, least: int = 10) -> DataFrame:
    """``(lang, phrase, length, a)``: how often every phrase occurs that occurs ``least`` times.

    A row of length 0 for each language counts all its words.  Texts and languages are taken as in :func:`mine_phrases`.
    """
    docs = _dealt(docs.select(F.col(text).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang")))
    spark = docs.sparkSession
    none, short = np.zeros(COUNTERS // 8, np.uint8), slice(COUNTERS // 16)
    # What was marked before each scan; before the first cycle, nothing had been counted.
    marked, counters = [none], np.zeros((COUNTERS // PART, PART), np.uint8)
    while len(marked) <= SHARDS or not np.array_equal(marked[-1][short], marked[-1 - SHARDS][short]):
        scan = len(marked) - 1
        bitmaps = spark.sparkContext.broadcast((marked[scan], marked[scan - SHARDS] if scan >= SHARDS else None))
        found = docs.where(F.col("shard") == scan % SHARDS).mapInArrow(_due_counter(bitmaps, max_words), _COUNTED)
        _add(counters, found)
        marked.append(np.packbits(counters >= min(least, _FULL), bitorder="little"))
    docs = _in_large_tasks(docs)
    bitmap = spark.sparkContext.broadcast(_frequent(docs, spark.sparkContext.broadcast(marked[-1]), max_words, least))
    exact = docs.mapInArrow(_exact_counter(bitmap, max_words), _PHRASES)
    exact = exact.groupBy("lang", "phrase", "length").agg(F.sum("times").alias("a"))
    return saved(exact.where(f"length = 0 OR a >= {least}"))


def _in_large_tasks(docs: DataFrame) -> DataFrame:
    """The stored texts in as few tasks as keep all cores busy, or more if they exceed :data:`TASK_BYTES`."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.coalesce(cores * (size // (cores * TASK_BYTES) + 1))


def _frequent(docs: DataFrame, marked, max_words: int, least: int) -> np.ndarray:
    """A bitmap of the long hashes that occur ``least`` times among the phrases in ``marked``."""
    found = docs.mapInArrow(_hash_counter(marked, max_words), _COUNTED).repartition("part").sortWithinPartitions("part")
    found = saved(found.mapInArrow(lambda batches: _frequent_hashes(batches, least), "hash bigint"))
    bits = max(1 << 20, 1 << (BITS_A_PHRASE * found.count()).bit_length())
    bitmap = np.zeros(bits // 8, np.uint8)
    piece = F.expr(f"pmod(hash, {bits}) div {8 * PART}").cast("int")

    def pieces(table: pa.Table) -> pa.Table:
        places = table["hash"].to_numpy() % (8 * PART)
        flags = np.zeros(8 * PART, bool)
        flags[places] = True
        return pa.table({"piece": table["piece"][:1], "bits": [np.packbits(flags, bitorder="little").tobytes()]})

    # Only the bitmap reaches the driver.
    for number, part in found.withColumn("piece", piece).groupBy("piece").applyInArrow(pieces, "piece int, bits binary").collect():
        bitmap[number * PART : (number + 1) * PART] = np.frombuffer(part, np.uint8)
    return bitmap


def _hash_counter(marked, max_words: int):
    """Counts the marked phrases in batches of texts by long hashes."""

    def rows(found: list[np.ndarray]) -> pa.RecordBatch:
        return _part_rows(*np.unique(np.concatenate(found), return_counts=True), 1 << PLACE_BITS, np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for block in text_blocks(batch["text"], COUNTED_BYTES):
                _, hashes, joined = _hashed_words(block, batch["lang"][block.first : block.last])
                at = np.arange(len(hashes))
                for length in range(1, max_words + 1):
                    good = _has(marked.value, _counter_places(hashes, length == max_words))
                    found.append(_long_hashes(hashes[good]))
                    at, hashes, _ = _longer(at, hashes, good, joined)
                if sum(map(len, found)) > HELD_HASHES:
                    yield rows(found)
                    found = []
        if found:
            yield rows(found)

    return run


def _long_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - DEALT_BITS - PLACE_BITS)).astype(np.int64)


def _frequent_hashes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The long hashes that were counted ``least`` times; rows come sorted by part."""

    def added(held: list) -> tuple[np.ndarray, np.ndarray]:
        places, times = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(places)
        places, times = places[order], times[order]
        first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        return places[first], np.minimum(np.add.reduceat(times, first, dtype=np.int64), _FULL).astype(np.uint8)

    def frequent(part: int, held: list) -> pa.RecordBatch:
        places, times = added(held)
        places = places[times >= min(least, _FULL)].astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(places + (part << PLACE_BITS))], names=["hash"])

    now, held, n, known = None, [], 0, 0
    for batch in batches:
        for part, places, times in zip(*batch.columns, strict=True):
            if part.as_py() != now:
                if held:
                    yield frequent(now, held)
                now, held, n, known = part.as_py(), [], 0, 0
            held.append((np.frombuffer(places.as_buffer(), np.uint32), np.frombuffer(times.as_buffer(), np.uint8)))
            n += len(held[-1][0])
            if n > 2 * known + HELD_HASHES:
                held = [added(held)]
                n = known = len(held[0][0])
    if held:
        yield frequent(now, held)


def _dealt(docs: DataFrame) -> DataFrame:
    """The texts stored in shards of about equal size, so that a scan reads its own shard only."""
    path = f"{checkpoint_dir(docs.sparkSession).rstrip('/')}/{uuid.uuid4().hex}"
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(SHARDS)).cast("int")
    docs.withColumn("shard", shard).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema("text string, lang string, shard int").parquet(path)


def _part_rows(places: np.ndarray, times: np.ndarray, size: int = PART, kind: type = np.uint16) -> pa.RecordBatch:
    """Counters, in ascending order of place, with one row for each part of ``size``."""
    first = np.flatnonzero(np.diff(places // size, prepend=-1))
    edges = np.append(first, len(places)).tolist()
    within, times = (places % size).astype(kind), np.minimum(times, _FULL).astype(np.uint8)
    columns = [[x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)] for x in (within, times)]
    return pa.RecordBatch.from_arrays(
        [pa.array((places[first] // size).astype(np.int32)), *(pa.array(x, pa.binary()) for x in columns)],
        names=["part", "places", "times"],
    )


def _add(counters: np.ndarray, rows: DataFrame) -> None:
    """Add what a scan has counted to ``counters``, one row of which belongs to each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places, times in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                sums = parts.setdefault(part, np.zeros(PART, np.uint8))
                places = np.frombuffer(places, np.uint16)
                sums[places] = np.minimum(sums[places].astype(np.int64) + np.frombuffer(times, np.uint8), _FULL)
        for part, sums in parts.items():
            used = np.flatnonzero(sums)
            # A part that is mostly used is passed on whole, which takes less room than the places.
            places, times = (used.astype(np.uint16), sums[used]) if 3 * len(used) < PART else (used[:0], sums)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "places": [places.tobytes()], "times": [times.tobytes()]})

    # The result is never larger than the counters.
    for part, places, times in rows.repartition("part").mapInArrow(run, _COUNTED).collect():
        where = np.frombuffer(places, np.uint16) if places else slice(None)
        counters[part, where] = np.minimum(counters[part, where].astype(np.int64) + np.frombuffer(times, np.uint8), _FULL)


def _has(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def _counter_places(hashes: np.ndarray, longest: bool) -> np.ndarray:
    half = COUNTERS // 2
    return (hashes % np.uint64(half)).astype(np.int64) + half * longest


def _hashed_words(block: TextBlock, langs: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, a hash of each with its language, and whether each belongs to one piece with the next."""
    words, langs = find_words(block, _WORD), langs.dictionary_encode()
    salts = mix(np.array([zlib.crc32(x.encode()) for x in langs.dictionary.to_pylist()], np.uint64))
    hashes = mix(word_hashes(block, words, lower=True) ^ salts[langs.indices.to_numpy()[words.owners]])
    piece = np.cumsum(_BREAK[block.data], dtype=np.int32)[words.starts]
    return words, hashes, (np.diff(piece) == 0) & (np.diff(words.owners) == 0)


def _longer(at: np.ndarray, hashes: np.ndarray, good: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases one word longer, each made of two overlapping ones that are both ``good``.

    ``at`` holds the first words of the phrases.  Gives the same for the longer ones, their hashes, and
    the places in ``at`` of their first parts; the second part always follows the first.
    """
    left = np.flatnonzero((np.diff(at) == 1) & good[:-1] & good[1:] & joined[at[:-1]]) if len(at) else at
    return at[left], mix(hashes[left] * _STEP + hashes[left + 1]), left


def _due_counter(bitmaps, max_words: int):
    """Counts what is due in batches of texts; ``bitmaps`` holds what is marked now, and what was a cycle ago."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = bitmaps.value
        for batch in batches:
            for block in text_blocks(batch["text"], COUNTED_BYTES):
                words, hashes, joined = _hashed_words(block, batch["lang"][block.first : block.last])
                # Phrases that were counted a cycle ago already, as all words were.
                at, earlier, found = np.arange(len(hashes)), np.full(len(hashes), before is not None), []
                for length in range(1, max_words + 1):
                    places = _counter_places(hashes, length == max_words)
                    found.append(places[~earlier])
                    if length < max_words:
                        at, hashes, left = _longer(at, hashes, _has(now, places), joined)
                        if before is not None:
                            # A mark alone can be that of another phrase with the same counter.
                            earlier &= _has(before, places)
                        earlier = earlier[left] & earlier[left + 1]
                yield _part_rows(*np.unique(np.concatenate(found), return_counts=True))

    return run


def _exact_counter(bitmap, max_words: int):
    """Counts the phrases in ``bitmap`` in batches of texts by their words, and all words of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"], COUNTED_BYTES):
                langs = batch["lang"][block.first : block.last]
                words, hashes, joined = _hashed_words(block, langs)
                yield from _exact_counts(block, langs.dictionary_encode(), words, hashes, joined, bitmap.value, max_words)

    return run


def _exact_counts(
    block: TextBlock, langs: pa.DictionaryArray, words: Words, hashes: np.ndarray, joined: np.ndarray, frequent: np.ndarray, max_words: int
) -> Iterator[pa.RecordBatch]:
    lang_of = langs.indices.to_numpy()[words.owners].astype(np.int64)

    def rows(lang: np.ndarray, phrases: pa.Array, length: int, times: np.ndarray) -> pa.RecordBatch:
        columns = [langs.dictionary.take(pa.array(lang)), phrases, pa.array(np.full(len(times), length, np.int32)), pa.array(times)]
        return pa.RecordBatch.from_arrays([x.cast(pa.string()) if i < 2 else x for i, x in enumerate(columns)], names=["lang", "phrase", "length", "times"])

    sizes = np.bincount(lang_of, minlength=len(langs.dictionary))
    yield rows(np.arange(len(sizes)), pa.array([""] * len(sizes)), 0, sizes)
    # All letters of words, one word after the other; each distinct word gets a number.
    letters = _LOWER[block.data[_WORD[block.data]]]
    offsets = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
    spelled = pa.Array.from_buffers(pa.large_string(), len(hashes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    spelled = spelled.dictionary_encode()
    word = spelled.indices.to_numpy().astype(np.int64)
    at, numbers = np.arange(len(hashes)), lang_of * len(spelled.dictionary) + word
    for length in range(1, max_words + 1):
        good = _has(frequent, _long_hashes(hashes) % (8 * len(frequent)))
        _, first, phrase, times = np.unique(numbers[good], return_index=True, return_inverse=True, return_counts=True)
        start = at[good][first]
        parts = [spelled.dictionary.take(pa.array(word[start + i])) for i in range(length)]
        yield rows(lang_of[start], pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())), length, times)
        if length < max_words:
            numbers = np.zeros(len(at), np.int64)
            numbers[good] = phrase
            at, hashes, left = _longer(at, hashes, good, joined)
            numbers = numbers[left] * max(1, len(first)) + numbers[left + 1]
