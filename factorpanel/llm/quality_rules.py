"""Quality rules for documents, and for the hosts that deliver them.

A document fails if it is short or repeats itself.  Failures are then counted by host.  Rates of
hosts with few documents say little, so each is drawn towards the overall rate by a beta prior
fitted to all hosts.  Hosts of which most documents fail by that estimate lose the rest as well.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.spark_tools import broadcast_if_small, fresh_name, saved, with_text_columns
from factorpanel.llm.text_arrays import (
    SPACED,
    TextBlock,
    byte_class,
    distinct_sets,
    find_words,
    window_hashes,
    word_hashes,
)

#: Documents with fewer words fail.
LEAST_WORDS = 10
#: Documents fail if a higher percentage of their words stands in repeated windows.
MOST_REPEATED = 20
WINDOW_WORDS = 5
#: A host is rejected if more than this part of its documents is estimated to fail.
MOST_FAILED = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = ~byte_class(b"#*$%&|<>")
_LINES = byte_class(b"\n")


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Add the measures of each document, ``base_failed`` and ``kept``.

    Measures: ``n_words`` (between white space), ``word_chars`` (their code points), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line)
    and ``n_repeat_words`` (words in five-word windows that the text holds twice or more).  They
    replace columns of the same names.  NULL texts count as empty and fail.  Documents without a
    host share one.  Repeated rows are judged each, and an empty table gives an empty result.
    """
    docs = docs.drop(*MEASURES, "base_failed", "kept")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = with_text_columns(docs, text, _measure, MEASURES).withColumn("base_failed", failed)
    key = fresh_name(judged, "host")
    thin = with_text_columns(docs.select(F.col(host).alias(key), text), text, _measure, MEASURES)
    verdicts = broadcast_if_small(saved(rejected_hosts(thin.select(key, failed.alias("failed")), key)))
    return (
        judged.join(verdicts, F.col(host).eqNullSafe(F.col(key)), "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected").isNull())
        .drop(key, "rejected")
    )


def rejected_hosts(rows: DataFrame, host: str) -> DataFrame:
    """The hosts whose estimated rate of failures is above :data:`MOST_FAILED`, from one row a document."""
    hosts = saved(rows.groupBy(host).agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("int")).alias("f")))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("f").alias("f"), F.count("*").alias("hosts")).first()
    rate = (total.f or 0) / (total.n or 1)
    spread = hosts.agg((F.sum(F.expr(f"n * pow(f / n - {rate!r}D, 2)")) / F.sum("n")).alias("s")).first().s or 0.0
    strength = prior_strength(rate, spread, total.hosts / (total.n or 1))
    estimate = (F.col("f") + rate * strength) / (F.col("n") + strength)
    return hosts.where(estimate > MOST_FAILED).select(host, F.lit(True).alias("rejected"))


def prior_strength(rate: float, spread: float, chance: float) -> float:
    """Number of documents that the prior counts for, by the method of moments.

    ``spread`` is the variance of the hosts' rates, weighted by documents.  ``chance`` times
    rate * (1 - rate) of it is what sampling alone brings about.
    """
    noise = rate * (1 - rate)
    between = spread - chance * noise
    return min(max((noise - spread) / between, 1.0), 1e6) if between > 1e-12 else 1e6


def _measure(block: TextBlock) -> list[np.ndarray]:
    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])

    words = find_words(block)
    hashes = word_hashes(block, words)
    letters = SPACED[block.data] & ((block.data & 0xC0) != 0x80)

    lines = find_words(block, _LINES)
    full = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    owners = lines.owners[full]
    different = np.diff(distinct_sets(word_hashes(block, lines)[full], owners, block.n_texts)[1])
    repeated_lines = np.bincount(owners, minlength=block.n_texts) - different

    windows, starts = window_hashes(hashes, words, WINDOW_WORDS)
    keys = (words.owners[starts].astype(np.uint64) << np.uint64(52)) | (windows >> np.uint64(12))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    starts = starts[np.isin(keys, twice)] if len(twice) else starts[:0]
    cover = np.zeros(len(hashes) + WINDOW_WORDS + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + WINDOW_WORDS, -1)
    repeated = np.cumsum(cover)[: len(hashes)] > 0
    return [
        words.counts,
        per_text(letters, block.offsets),
        per_text(_SYMBOLS[block.data], block.offsets),
        repeated_lines,
        per_text(repeated, words.bounds),
    ]
