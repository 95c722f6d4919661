"""Near-duplicate documents, found with bottom-k sketches and confirmed on full shingle sets.

One hash function orders all word shingles, and a document's sketch keeps its lowest values.
Documents that keep the same value stand in the same inverted list.  The work goes in these
steps:

* Documents with equal shingle sets collapse into one representative first.
* Two similar documents share at least a known number of retained values, so a document
  need only stand in the lists of its rarest values: all but that number of them.  Frequent
  phrases then lead to no comparisons.
* Members of a list are compared by the sketch of their union, which rules out nearly all
  unrelated pairs.
* Pairs that remain are confirmed by the exact Jaccard index of their full sets.
* Links give connected components.

Large groups of near copies and pages of one template have long lists.  So each document is first
checked against its most typical partner, which joins most of a group into one component.  The
others are described by how they differ from the most typical document of their group, and only those
that differ in the same way are compared.  Members of long lists without a common center are matched
by the rarest values of their full sets, where the places of the first common value bound how much
two sets can share.  No document, value or pair is dropped.  The number of retained values that
sketches must share is such that a pair that is just similar enough is missed about once in ten
million times.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.components import connected_components
from factorpanel.llm.spark_tools import broadcast_if_small, saved
from factorpanel.llm.text_arrays import (
    BLOCK_BYTES,
    distinct_sets,
    find_words,
    mix,
    text_blocks,
    window_hashes,
    word_hashes,
)

#: Values that a sketch keeps.
KEPT = 32
#: Chance that a pair of exactly the wanted similarity shares fewer retained values than assumed.
MISSED = 1e-7
#: A list is compared in full at once if that takes up to so many pairs a member.
PARTNERS = 64
#: Rows of one list that a task holds at a time.
HELD_ROWS = 50_000

#: Members, and differences of all of them, that one block of a comparison holds on average.
BLOCK_MEMBERS = 1000
BLOCK_DIFFERENCES = 1 << 21
#: Shingles of all sets of a step up to which those of the centers are broadcast: 32 MB.
CENTER_SHINGLES = 1 << 22

_NONE = 1 << 62


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents linked by similar texts.

    Two documents are linked if the Jaccard index of their sets of ``shingle_words``-word
    shingles (A-Z as a-z, words between white space) is at least ``percent`` / 100.  A text
    with fewer words, but not none, has one shingle.  Returns ``key``, ``n_shingles``,
    ``component_id`` (the smallest key that links lead to, itself included) and ``kept``
    (true for that smallest one).

    NULL, empty and blank texts have no shingles and stand alone.  Rows without a key are
    kept with a NULL component.  Rows that repeat a key count as one document.  An empty
    table gives an empty result.
    """
    docs = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    sketches = saved(
        docs.mapInArrow(
            lambda batches: _sketches(batches, shingle_words),
            "id bigint, n bigint, high bigint, low bigint, sketch array<bigint>",
        )
    )
    sets = saved(
        sketches.where("n > 0 AND id IS NOT NULL")
        .groupBy("high", "low")
        .agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "sketch")))
    )
    components = _components(docs, sets, shingle_words, percent)
    first = sets.select("high", "low", F.col("id").alias("same"))
    component = F.when(F.col("id").isNotNull(), F.least("id", F.coalesce("component", "same", "id")))
    return (
        sketches.select("id", "n", "high", "low")
        .join(first, ["high", "low"], "left")
        .join(components.withColumnRenamed("id", "same"), "same", "left")
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
    )


def _components(docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    lists = saved(_lists(sets, percent))
    near = lists.repartition("key").sortWithinPartitions("key", F.desc("weight"), "id")
    near = near.mapInArrow(
        lambda batches: _nearest(batches, percent), "a bigint, b bigint, weight bigint, long boolean"
    )
    typical = F.struct("weight", "b")
    near = near.groupBy("a").agg(
        F.max_by("b", typical).alias("b"), F.max_by("b", F.when(F.col("long"), typical)).alias("center")
    )
    near = saved(near)
    links, components = _check(docs, near.select("a", "b"), None, shingle_words, percent)

    members = saved(_members(near, components))
    links = saved(links.unionByName(_links_around_centers(docs, members, shingle_words, percent)))
    components = saved(connected_components(links))

    rows = lists.join(components, "id", "left").join(members.select("id", "center"), "id", "left")
    rows = rows.withColumn("component", F.coalesce("component", "id"))
    several = "min(component) < max(component) AND (min(center) < max(center) OR count(center) < count(*))"
    open_keys = rows.groupBy("key").agg(F.expr(several).alias("open")).where("open").select("key")
    rows = saved(rows.join(open_keys, "key", "left_semi").withColumn("center", F.coalesce("center", F.lit(_NONE))))
    found = rows.repartition("key").sortWithinPartitions("key", F.desc("weight"), "id")
    found = saved(
        found.mapInArrow(
            lambda batches: _compare_lists(batches, percent), "a bigint, b bigint, weight bigint, unfinished bigint"
        )
    )
    pairs = saved(found.where("a IS NOT NULL").select("a", "b", "weight").distinct())
    links, components = _confirm(docs, pairs, links, components, shingle_words, percent)
    long = found.where("unfinished IS NOT NULL").select(F.col("unfinished").alias("key")).distinct()
    if long.isEmpty():
        return components
    rest = rows.drop("component").join(long, "key", "left_semi").join(components, "id", "left")
    rest = rest.withColumn("component", F.coalesce("component", "id"))
    pairs = saved(_unconnected_pairs(docs, rest, shingle_words, percent))
    return _confirm(docs, pairs, links, components, shingle_words, percent)[1]


def _members(near: DataFrame, components: DataFrame) -> DataFrame:
    """Documents of long lists: ``id``, ``component`` and the ``center`` of their group.

    The center is the most typical document found by going from each to its most typical partner.
    Which one it is matters for the work alone, not for the result.
    """
    centers = near.where("center IS NOT NULL").select(F.col("a").alias("id"), "center")
    for _ in range(2):
        above = centers.select(F.col("id").alias("center"), F.col("center").alias("above"))
        centers = saved(centers.join(above, "center", "left").select("id", F.coalesce("above", "center").alias("center")))
    tops = centers.select(F.col("center").alias("id")).distinct().join(centers, "id", "left_anti")
    members = centers.unionByName(tops.withColumn("center", F.col("id"))).join(components, "id", "left")
    return members.withColumn("component", F.coalesce("component", "id"))


def _links_around_centers(docs: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that connect all similar documents of one group that aren't connected yet."""
    every = members.select("center", "component").unionByName(members.select(F.col("id").alias("center"), "component"))
    mixed = every.groupBy("center").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    inside = saved(members.join(mixed, "center", "left_semi"))
    ids = saved(inside.select(F.explode(F.array("id", "center")).alias("id")).distinct())
    texts = docs.join(broadcast_if_small(ids), "id", "left_semi")
    return links_around_centers(saved(_full_sets(texts, shingle_words, percent)), inside, percent)


def links_around_centers(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links between members of one group that connect all that are similar.

    ``sets`` has ``id``, ``shingles`` and their number ``n``; ``members`` has ``id``, ``component`` and
    ``center``.  Each set is described by its difference from the set of its center: what it has more,
    and what it lacks.  Two sets are similar if few shingles are in one alone, so two that both stray far
    from the center must stray in the same way.  What only one member has more can't be shared, so pages
    of one template with texts of their own make no pairs, and neither do most copies with edits of
    their own, however many there are.

    With d and e for the sizes of two differences, m and n for those of the sets, and q for
    (100 - percent) / (100 + percent), similar sets share (d + e - q (m + n)) / 2 differences at least.
    Members similar to the center are linked with it, so that of any other pair one isn't.

    Members with a rare difference in common are compared in one task, which returns only links that join
    components, at most one a member.  Many of them are dealt out to several tasks in blocks.
    """
    more, less = 100 + percent, 100 - percent
    center = sets.select(F.col("id").alias("center"), F.col("shingles").alias("other"), F.col("n").alias("n_center"))
    few = (sets.agg(F.sum("n")).first()[0] or 0) <= CENTER_SHINGLES
    both = members.join(sets.select("id", "shingles", "n"), "id").join(F.broadcast(center) if few else center, "center")
    apart = F.concat(F.array_except("shingles", "other"), F.array_except("other", "shingles"))
    both = both.select("id", "component", "center", "n", "n_center", apart.alias("apart"))
    both = both.withColumn("apart", F.expr("transform(apart, x -> xxhash64(center, x))")).withColumn("d", F.size("apart"))
    both = both.withColumn("far", F.expr(f"{more} * d > {less} * (n + n_center)"))
    # What a set shares with one that is far from the center, and what a far one shares with any.
    both = both.withColumn("most", F.expr(f"greatest(({less} * (n_center - n) + {more} * d) div {2 * more} + 1, 1)"))
    any_set = f"{percent} * ({more} * d - {less} * n) - {100 * less} * n"
    both = both.withColumn("any", F.expr(f"greatest(({any_set} + {percent * more - 1}) div {percent * more}, 1)"))
    both = saved(both.withColumn("least", F.expr("IF(far, least(most, any), most)")))

    rows = _rarest(both, "apart").select("id", "key", "place")
    rows = rows.join(both.select("id", "component", "n", "d", "far", "most", "apart"), "id")
    rows = saved(rows.where("far OR place <= d - most"))
    blocks = f"ceil(greatest(count(*) / {BLOCK_MEMBERS}, sum(d) / {BLOCK_DIFFERENCES}))"
    keys = rows.groupBy("key").agg(
        F.expr(blocks).cast("int").alias("blocks"),
        F.expr("max(far) AND min(component) < max(component)").alias("open"),
    )
    rows = rows.join(keys.where("open").select("key", "blocks"), "key").withColumn("own", F.expr("pmod(hash(id), blocks)"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    rows = rows.select(
        "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "component", "n", "apart"
    )
    found = rows.groupBy("key", "i", "j").applyInArrow(lambda table: _joining_links(table, percent), "a bigint, b bigint")
    direct = both.where("NOT far AND id <> center").select(F.col("id").alias("a"), F.col("center").alias("b"))
    return found.unionByName(direct)


def _joining_links(table: pa.Table, percent: int) -> pa.Table:
    """Links between similar sets that join their components; sets are given by differences from one center."""
    ids, label, n = (table[c].to_numpy().copy() for c in ("id", "component", "n"))
    apart = table["apart"].combine_chunks()
    sizes = np.diff(np.asarray(apart.offsets))
    values, place, often = np.unique(np.asarray(apart.flatten()), return_inverse=True, return_counts=True)
    column = np.where(often > 1, np.cumsum(often > 1) - 1, -1)[place]
    owner = np.repeat(np.arange(len(ids)), sizes)
    common = np.zeros((len(ids), len(ids)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, 1024):
        part = (column >= first) & (column < first + 1024)
        has = np.zeros((len(ids), 1024), np.float32)
        has[owner[part], column[part] - first] = 1
        common += has @ has.T
    a, b = [], []
    for row in range(len(ids)):
        apart_by = sizes[row] + sizes - 2 * common[row].astype(np.int64)
        alike = ((100 + percent) * apart_by <= (100 - percent) * (n[row] + n)) & (label != label[row])
        joined, first = np.unique(label[alike], return_index=True)
        a += [ids[row]] * len(joined)
        b += ids[alike][first].tolist()
        label[np.isin(label, joined)] = label[row]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def least_shared(kept: int, percent: int) -> int:
    """Retained values that two documents of the wanted similarity share, but for a chance of :data:`MISSED`."""
    share, chance, n = percent / 100, 0.0, 0
    while (chance := chance + math.comb(kept, n) * share**n * (1 - share) ** (kept - n)) <= MISSED:
        n += 1
    return n


def _lists(sets: DataFrame, percent: int) -> DataFrame:
    """Members of the inverted lists: each set under its rarest retained values.

    ``weight`` is high for the members most typical of a group, whose values are most frequent.
    """
    many = least_shared(KEPT, percent)
    # A sketch that holds its whole set may have a larger partner, whose sketch lacks some values of both.
    partial = f"greatest(n - (n * 100 div {percent} - {KEPT}), {many})"
    few = F.expr(f"least((n * {percent} + 99) div 100, {partial})")
    least = F.when(F.col("n") > KEPT, many).otherwise(few)
    return _rarest(sets.withColumn("least", least), "sketch").join(sets.select("id", "sketch"), "id")


def _rarest(sets: DataFrame, values: str) -> DataFrame:
    """Each set under its rarest values: all but ``least`` - 1, so that similar sets meet.

    ``place`` counts the set's values that are rarer.  Values of one set alone lead nowhere
    and are left out.
    """
    rows = sets.select("id", F.explode(values).alias("key"))
    often = rows.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    shared = (
        rows.join(often, "key")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("rows", "key"))).alias("keys"), F.sum("rows").alias("weight"))
    )
    return (
        sets.select("id", "n", "least", F.size(values).alias("size"))
        .join(shared, "id")
        .where("size(keys) >= least")
        .withColumn("keys", F.expr("slice(keys, 1, CAST(size(keys) - least + 1 AS int))"))
        .select("id", "n", "weight", F.expr("size - size(keys) - least + 1").alias("alone"), F.posexplode("keys.key"))
        .select("id", "n", "weight", F.expr("alone + pos").alias("place"), F.col("col").alias("key"))
    )


def _confirm(docs, pairs, links, components, shingle_words, percent) -> tuple[DataFrame, DataFrame]:
    """Confirm the pairs on full sets and add them to the links.

    First each document is checked against its most typical partner.  That joins most groups,
    and only pairs whose documents aren't connected by then are left to check.
    """
    for nearest in (True, False):
        own = components.select(F.col("id").alias("a"), F.col("component").alias("ca"))
        other = components.select(F.col("id").alias("b"), F.col("component").alias("cb"))
        pairs = pairs.join(own, "a", "left").join(other, "b", "left")
        pairs = saved(pairs.where("coalesce(ca, a) <> coalesce(cb, b)").select("a", "b", "weight"))
        if pairs.isEmpty():
            break
        typical = pairs.groupBy("a").agg(F.max_by("b", F.struct("weight", "b")).alias("b"))
        checked = saved(typical) if nearest else pairs.select("a", "b")
        links, components = _check(docs, checked, links, shingle_words, percent)
        if nearest:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
    return links, components


def _check(docs, pairs, links, shingle_words, percent) -> tuple[DataFrame, DataFrame]:
    """Compare the full sets of each pair; returns all links so far and their components."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.join(broadcast_if_small(ids), "id", "left_semi")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    new = both.select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: _similar(batches, shingle_words, percent), "a bigint, b bigint"
    )
    links = saved(new if links is None else links.unionByName(new))
    return links, saved(connected_components(links))


def _shingles(block, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(block)
    values, starts = window_hashes(word_hashes(block, words, lower=True), words, width)
    return values, words.owners[starts]


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            hashes, owners = _shingles(block, width)
            values, bounds = distinct_sets(hashes, owners, block.n_texts)
            counts = np.diff(bounds)
            prints = []
            for scattered in (mix(values), mix(~values)):
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(scattered, dtype=np.uint64)))
                prints.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
            kept = np.minimum(counts, KEPT)
            ends = np.concatenate(([0], np.cumsum(kept)))
            lowest = values[np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], kept)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].slice(block.first, block.n_texts),
                    pa.array(counts.astype(np.int64)),
                    *map(pa.array, prints),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lowest.astype(np.int64))),
                ],
                names=["id", "n", "high", "low", "sketch"],
            )


def _sketch_rows(column: pa.ListArray) -> np.ndarray:
    """Sketches as rows of one array, filled up with a value above all others."""
    counts = np.diff(np.asarray(column.offsets))
    out = np.full((len(column), KEPT), _NONE)
    out[np.arange(KEPT) < counts[:, None]] = np.asarray(column.flatten())
    return out


def _alike(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sketch of the union leaves room for the wanted similarity; set sizes must allow it."""
    able = np.flatnonzero(100 * np.minimum(n_a, n_b) >= percent * np.maximum(n_a, n_b))
    out = np.zeros(len(a), bool)
    for rows in np.array_split(able, len(able) // 20_000 + 1):
        both = np.sort(np.concatenate((a[rows], b[rows]), axis=1), axis=1)
        again = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != _NONE)
        place = np.arange(1, 2 * KEPT) - np.cumsum(again, axis=1)
        shared = (again & (place < KEPT)).sum(axis=1)
        size = (both != _NONE).sum(axis=1) - again.sum(axis=1)
        out[rows] = np.where(size < KEPT, 100 * shared >= percent * size, shared >= least_shared(KEPT, percent))
    return out


def _whole_lists(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[tuple]:
    """Columns and sketches of whole lists, sorted by ``key``, and whether the first and last go on elsewhere."""
    held, long = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [np.asarray(batch[c]) for c in columns] + [_sketch_rows(batch["sketch"])]
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows, strict=True)]
        last = int(np.searchsorted(rows[0], rows[0][-1]))
        if len(rows[0]) - last <= HELD_ROWS:
            if last:
                yield [x[:last] for x in rows], long, False
                long = False
            held = [x[last:] for x in rows]
        else:
            yield rows, long and last == 0, True
            held, long = [x[last : last + 1] for x in rows], True
    if held is not None:
        yield held, long, False


def _list_places(key: np.ndarray, first_long: bool, last_long: bool) -> tuple[np.ndarray, ...]:
    """For each row: the first row of its list, the rows after it there, and whether the list is short."""
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    sizes = np.diff(np.append(starts, len(key)))
    short = sizes <= 2 * PARTNERS
    short[0] &= not first_long
    short[-1] &= not last_long
    first = np.repeat(starts, sizes)
    return first, first + np.repeat(sizes, sizes) - np.arange(len(key)) - 1, np.repeat(short, sizes)


def _nearest(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The most typical partner ``b`` of each document ``a``, of the first in each list and the two before it.

    Lists come sorted by falling weight.  Partners from long lists stand apart.
    """
    for (key, ids, n, weight, sketch), *cut in _whole_lists(batches, ("key", "id", "n", "weight")):
        first, _, short = _list_places(key, *cut)
        rows = np.arange(len(key))
        left = np.concatenate((first, np.maximum(rows - 1, first), np.maximum(rows - 2, first)))
        right = np.tile(rows, 3)
        fit = _alike_rows(left, right, n, sketch, percent)
        left, right = left[fit], right[fit]
        a, b, strength, long = ids[right], ids[left], weight[left], ~short[right]
        order = np.lexsort((b, strength, long, a))
        a, b, strength, long = a[order], b[order], strength[order], long[order]
        best = np.ones(len(a), bool)
        best[:-1] = (a[1:] != a[:-1]) | (long[1:] != long[:-1])
        columns = [pa.array(x[best]) for x in (a, b, strength, long)]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "weight", "long"])


def _compare_lists(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the members of short lists in full, but for those of one component or around one center.

    Gives pairs to confirm, with the more typical document as ``b`` and its ``weight``, and the
    keys of long lists.
    """
    columns = ("key", "id", "n", "weight", "component", "center")
    for (key, ids, n, weight, component, center, sketch), *cut in _whole_lists(batches, columns):
        first, after, short = _list_places(key, *cut)
        lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        active, lag = np.flatnonzero(short & (after > 0)), 1
        while len(active):
            other = active + lag
            same = (center[active] == center[other]) & (center[active] != _NONE)
            apart = (component[active] != component[other]) & ~same
            lefts.append(active[apart])
            rights.append(other[apart])
            lag += 1
            active = active[after[active] >= lag]
        left, right = np.concatenate(lefts), np.concatenate(rights)
        fit = _alike_rows(left, right, n, sketch, percent)
        _, once = np.unique(np.stack((ids[right[fit]], ids[left[fit]])), axis=1, return_index=True)
        left, right = left[fit][once], right[fit][once]
        unfinished = np.unique(key[~short])
        empty = pa.nulls(len(unfinished), pa.int64())
        found = [pa.concat_arrays([pa.array(x), empty]) for x in (ids[right], ids[left], weight[left])]
        found.append(pa.concat_arrays([pa.nulls(len(left), pa.int64()), pa.array(unfinished)]))
        yield pa.RecordBatch.from_arrays(found, names=["a", "b", "weight", "unfinished"])


def _alike_rows(left, right, n, sketch, percent) -> np.ndarray:
    able = np.flatnonzero(100 * np.minimum(n[left], n[right]) >= percent * np.maximum(n[left], n[right]))
    able = able[left[able] != right[able]]
    fit = [
        part[_alike(sketch[left[part]], sketch[right[part]], n[left[part]], n[right[part]], percent)]
        for part in np.array_split(able, len(able) // 20_000 + 1)
    ]
    return np.concatenate(fit)


def _full_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                values, bounds = distinct_sets(*_shingles(block, width), block.n_texts)
                shingles = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.astype(np.int64)))
                ids = batch["id"].slice(block.first, block.n_texts)
                yield pa.RecordBatch.from_arrays([ids, shingles], names=["id", "shingles"])

    found = docs.select("id", "text").mapInArrow(sets, "id bigint, shingles array<bigint>")
    found = found.dropDuplicates(["id"]).withColumn("n", F.size("shingles"))
    return found.withColumn("least", F.expr(f"(n * {percent} + 99) div 100"))


def _unconnected_pairs(docs: DataFrame, lists: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs of list members in different components that may be similar."""
    mixed = lists.groupBy("key").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d")
    ids = saved(lists.join(mixed.select("key"), "key", "left_semi").select("id", "component", "center").distinct())
    members = docs.join(broadcast_if_small(ids.select("id")), "id", "left_semi")
    return unconnected_pairs(saved(_full_sets(members, shingle_words, percent)), ids, percent)


def unconnected_pairs(sets: DataFrame, ids: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets in different components that may be similar.

    ``sets`` has ``id``, ``shingles``, their number ``n`` and the ``least`` number that similar sets
    share; ``ids`` has the ``component`` of each ``id``, and may have its ``center``: pairs around one
    center are left out then.  Two sets whose first common value, in order of rarity, stands at certain
    places can't share more than the values from there on.
    """
    if "center" not in ids.columns:
        ids = ids.withColumn("center", F.lit(_NONE))
    rows = _rarest(sets, "shingles").join(ids, "id")
    rows = saved(rows.select("key", "id", "component", "center", "n", F.expr("n - place").alias("rest")))
    a = rows.select("key", *(F.col(c).alias(f"{c}_a") for c in rows.columns[1:]))
    b = rows.select("key", *(F.col(c).alias(f"{c}_b") for c in rows.columns[1:]))
    able = f"(100 + {percent}) * least(rest_a, rest_b) >= {percent} * (n_a + n_b)"
    around = f"(center_a <> center_b OR center_a = {_NONE})"
    pairs = a.join(b, "key").where(f"component_a < component_b AND {around} AND {able}")
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), F.lit(0).alias("weight")).distinct()


def _similar(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets reach the wanted Jaccard index."""
    for batch in batches:
        if not batch.num_rows:
            continue
        n, texts = batch.num_rows, (batch["text_a"], batch["text_b"])
        ends = np.cumsum(sum(pc.fill_null(pc.binary_length(x), 0).to_numpy().astype(np.int64) for x in texts))
        first, fit = 0, []
        while first < n:
            # Only the texts of one block are copied, each beside its partner.
            before = ends[first - 1] if first else 0
            last = min(max(int(np.searchsorted(ends, before + BLOCK_BYTES)), first + 1), first + 2000, n)
            both = pa.concat_arrays([x.slice(first, last - first) for x in texts])
            both = both.take(pa.array(np.arange(len(both)).reshape(2, -1).T.ravel()))
            (block,) = text_blocks(both, max_bytes=1 << 62)
            hashes, owners = _shingles(block, width)
            each = np.diff(distinct_sets(hashes, owners, block.n_texts)[1]).reshape(-1, 2).sum(axis=1)
            union = np.diff(distinct_sets(hashes, owners >> 1, last - first)[1])
            fit.append((100 * (each - union) >= percent * union) & (union > 0))
            first = last
        yield batch.select(["a", "b"]).filter(pa.array(np.concatenate(fit)))
