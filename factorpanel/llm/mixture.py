"""Mixing sources to target weights by balanced sampling.

A source that should make up more or less of the corpus than it does needs its documents
repeated or left out.  How often a document is taken has a whole part, the same for the whole
source, and a fraction.  The cube method settles the fractions: it moves the probabilities of a few
documents at a time along a direction that leaves the number of documents and of words
unchanged, until each is 0 or 1.  So the sample meets both totals far better than independent
draws would.  Blocks of documents are settled in parallel; each leaves at most two open, and
those go on to a next pass with some others of all lengths.  The last pass of a source rounds what
is open, which may be a very long text, and makes up for it by taking or leaving shorter ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.llm.spark_tools import broadcast_if_small, fresh_name, saved

#: Documents that one task settles at a time.
BLOCK_ROWS = 5_000
#: Documents of all lengths that each block passes on unsettled, to correct the total in the end.
PASSED_ON = 100
WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    seed: int = 1,
) -> DataFrame:
    """Add how often the mix takes each document: ``size`` (words), ``source_size``, ``target``, ``copies``.

    Sources in order of name, NULL last, have the ``weights``, repeated as needed.  The mix has as
    many words as ``docs``; a source's ``target`` is at most ``most`` times its words, and what it
    can't take goes to the others.  Rows that are equal in all columns are taken equally often.
    NULL texts have no words and follow their source's rate.  The same rows give the same result
    in any order and partitioning.  An empty table gives an empty result.
    """
    row = fresh_name(docs, "row")
    docs = docs.drop("size", "source_size", "target", "copies")
    docs = docs.withColumn("size", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint"))
    docs = docs.withColumn(row, F.xxhash64(F.lit(seed), *docs.columns))
    units = docs.groupBy(F.col(row).alias("row"), F.col(source).alias("source"), "size").agg(F.count("*").alias("rows"))
    units = saved(units)
    targets = saved(source_targets(units, weights, most))
    # Only documents taken more or less often than most of their source are sent to the texts.
    usual = targets.select(_group().alias("group"), F.round(_rate()).cast("bigint").alias("usual"))
    settled = _settle(units, targets, seed).join(broadcast_if_small(usual), "group").where("copies != usual")
    others = saved(settled.groupBy("row").agg(F.max("copies").alias("copies")))
    if row != "row":
        others = others.withColumnRenamed("row", row)
    own, most_take = fresh_name(docs, "name"), fresh_name(docs, "usual")
    targets = targets.select(
        F.col("source").alias(own), "source_size", "target", F.round(_rate()).cast("bigint").alias(most_take)
    )
    docs = docs.join(broadcast_if_small(others), row, "left").drop(row)
    docs = docs.join(broadcast_if_small(targets), F.col(source).eqNullSafe(F.col(own)), "left").drop(own)
    return docs.withColumn("copies", F.coalesce("copies", most_take)).drop(most_take)


def _group() -> Column:
    return F.xxhash64("source", F.col("source").isNull())


def _rate() -> Column:
    """How often a source's documents are taken on average."""
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)


def source_targets(units: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words that the mix should take from each source.

    Sources share by weight, up to ``most`` times their words.  In order of how soon they reach
    that, the first source that its share doesn't fill sets the share of all later ones.
    """
    sources = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.sum("rows").alias("n")
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    order = Window.orderBy("fills", F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("fills", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("full", F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("left", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("share", (F.col("total") - F.coalesce("full", F.lit(0.0))) / F.col("left"))
        .withColumn("share", F.min(F.when(F.col("share") <= F.col("fills"), F.struct("fills", "share"))).over(everything))
    )
    target = F.least("limit", F.col("weight") * F.col("share.share"))
    return sources.select("source", "source_size", "n", target.alias("target"))


def _settle(units: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    rates = targets.select(
        _group().alias("group"),
        _rate().alias("rate"),
    )
    open_rows = (
        units.withColumn("group", _group())
        .join(broadcast_if_small(rates), "group")
        .withColumn("copies", F.floor("rate"))
        .select("row", "group", "size", "rows", "copies", (F.col("rate") - F.col("copies")).alias("chance"))
    )
    settled = None
    while True:
        open_rows = saved(open_rows)
        counts = saved(open_rows.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")))
        blocks = open_rows.join(broadcast_if_small(counts), "group").withColumn("block", F.expr("pmod(row, blocks)"))
        moved = saved(
            blocks.groupBy("group", "block").applyInPandas(
                lambda rows: _settle_block(rows, seed),
                "row bigint, group bigint, size bigint, rows bigint, copies bigint, chance double",
            )
        )
        copies = (F.col("copies") + F.col("chance").cast("int")).alias("copies")
        done = moved.where("chance IN (0, 1)").select("row", "group", copies)
        settled = done if settled is None else settled.unionByName(done)
        if (counts.agg(F.max("blocks")).first()[0] or 0) <= 1:
            return settled
        open_rows = moved.where("chance NOT IN (0, 1)")


def _settle_block(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    # Long texts first, so that those still open in the end are short and round well.
    rows = rows.sort_values(["size", "row"], ascending=False, ignore_index=True)
    draws = np.random.default_rng([seed, len(rows), int(rows["row"].iloc[0]) & (2**63 - 1)])
    words, before = rows["rows"] * rows["size"], rows["chance"].to_numpy()
    last = rows["blocks"].iloc[0] == 1
    now = np.arange(len(rows))
    if not last:
        now = np.delete(now, np.linspace(0, len(rows) - 1, min(PASSED_ON, len(rows))).astype(int))
    after = before.copy()
    after[now] = settle(rows["rows"][now].tolist(), words[now].tolist(), before[now].tolist(), draws)
    rows["chance"] = land(words.to_numpy(), before, after) if last else after
    return rows[["row", "group", "size", "rows", "copies", "chance"]]


def settle(counts: list, words: list, chances: list[float], draws: np.random.Generator) -> list[float]:
    """Move chances to 0 or 1 until at most two are left, keeping the sums of counts and of words.

    The expected value of every chance stays what it was.
    """
    chances = list(chances)
    active = []
    for i, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        way = (
            counts[b] * words[c] - counts[c] * words[b],
            counts[c] * words[a] - counts[a] * words[c],
            counts[a] * words[b] - counts[b] * words[a],
        )
        if not any(way):
            way = (counts[b], -counts[a], 0)
        up = min((1 - chances[k]) / w if w > 0 else chances[k] / -w for k, w in zip(active, way, strict=True) if w)
        down = min(chances[k] / w if w > 0 else (1 - chances[k]) / -w for k, w in zip(active, way, strict=True) if w)
        step = up if draws.random() * (up + down) < down else -down
        for k, w in zip(active, way, strict=True):
            chances[k] += step * w
            if chances[k] < 1e-9 or chances[k] > 1 - 1e-9:
                chances[k] = float(round(chances[k]))
        active = [k for k in active if 0 < chances[k] < 1]
    return chances


def land(words: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Round the few chances left and correct the sum of words by others that had a choice.

    ``before`` are the chances that the sum should meet, ``after`` those that settling left.
    """
    wanted, free = float(words @ before), np.flatnonzero((before > 0) & (before < 1) & (words > 0))
    left = np.flatnonzero((after > 0) & (after < 1))
    best = None
    for ends in product((0.0, 1.0), repeat=len(left)):
        taken = after.copy()
        taken[left] = ends
        missing = _correct(words, taken, free, wanted - float(words @ taken))
        if best is None or abs(missing) < best[0]:
            best = abs(missing), taken
    return best[1]


def _correct(words: np.ndarray, taken: np.ndarray, free: np.ndarray, missing: float) -> float:
    """Take or leave one text, or swap two, as long as that brings the sum nearer; returns what is missing then."""
    while abs(missing) >= 0.5:
        inside, outside = free[taken[free] == 1], free[taken[free] == 0]
        # A row less, or none, is put beside each row more, or none: the two nearest in length.
        less = np.append(inside, -1)
        less_words = np.append(words[inside], 0)
        order = np.argsort(less_words, kind="stable")
        less, less_words = less[order], less_words[order]
        more, more_words = np.append(outside, -1), np.append(words[outside], 0)
        above = np.searchsorted(less_words, more_words - missing)
        pairs = np.stack((np.maximum(above - 1, 0), np.minimum(above, len(less) - 1)))
        rest = np.abs(missing - more_words + less_words[pairs])
        side, place = np.unravel_index(np.argmin(rest), rest.shape)
        if rest[side, place] > abs(missing) - 0.5:
            break
        add, drop = more[place], less[pairs[side, place]]
        missing -= more_words[place] - less_words[pairs[side, place]]
        taken[add if add >= 0 else []] = 1.0
        taken[drop if drop >= 0 else []] = 0.0
    return missing
