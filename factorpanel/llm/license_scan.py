"""License notices in documents, found by patience alignment with templates.

Words that occur once in both a template and a stretch of text are anchors.  The longest
sequence of anchors in the same order is kept, and the gaps between them are aligned the same way,
with the words that are unique there.  The part of the template that finds a partner is its
coverage.  So notices with changed, missing or added words are still found.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from factorpanel.llm.text_arrays import ALPHANUMERIC, find_words, text_blocks, word_hashes

#: Common notices by which works name their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT (full)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Part of a template that a text must hold.
LEAST_COVERAGE = 0.8


def license_notices(
    docs: DataFrame, text: str = "text", templates: Mapping[str, str] = NOTICES, least: float = LEAST_COVERAGE
) -> DataFrame:
    """Add ``licenses``: the templates found, as ``name``, ``coverage``, and the ``first`` word and ``end`` of the place.

    Each template is reported once, where it is covered best, first if places tie.  Words are
    runs of letters, digits and characters beyond ASCII, A-Z as a-z.  Texts that are NULL, empty
    or without notices have an empty list.  An existing column ``licenses`` is replaced.
    """
    docs = docs.drop("licenses")
    names = list(templates)
    (block,) = text_blocks(pa.array(list(templates.values()), pa.string()), max_bytes=1 << 62)
    words = find_words(block, ALPHANUMERIC)
    hashes = word_hashes(block, words, lower=True)
    rows = [hashes[a:b].tolist() for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
    vocabulary = np.unique(hashes)
    fields = [("name", "string"), ("coverage", "double"), ("first", "bigint"), ("end", "bigint")]
    found = T.ArrayType(T.StructType([T.StructField(a, T._parse_datatype_string(b)) for a, b in fields]))
    kind = pa.list_(pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("first", pa.int64()), ("end", pa.int64())]))

    def scan(batch: pa.RecordBatch) -> Iterator[list[dict]]:
        for block in text_blocks(batch[text]):
            words = find_words(block, ALPHANUMERIC)
            hashes = word_hashes(block, words, lower=True)
            known = np.flatnonzero(np.isin(hashes, vocabulary))
            bounds = np.searchsorted(known, words.bounds)
            for i in range(block.n_texts):
                own = known[bounds[i] : bounds[i + 1]]
                places: dict[int, list[int]] = {}
                for place, word in zip((own - words.bounds[i]).tolist(), hashes[own].tolist(), strict=True):
                    places.setdefault(word, []).append(place)
                texts = hashes[words.bounds[i] : words.bounds[i + 1]]
                hits = ((name, best_cover(row, texts, places, least)) for name, row in zip(names, rows, strict=True))
                yield [{"name": name, "coverage": x[0], "first": x[1], "end": x[2]} for name, x in hits if x]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(scan(batch)), kind)], names=[*batch.schema.names, "licenses"]
            )

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("licenses", found)]))


def best_cover(
    template: Sequence[int], text: np.ndarray, places: Mapping[int, list[int]], least: float
) -> tuple[float, int, int] | None:
    """Coverage, first word and end of the place where ``text`` covers the template best, if it does enough.

    ``places`` has the positions in the text of the template's words.  Every place where the rarest
    of them stands is aligned, with room for a quarter more words around it.
    """
    present = [i for i, word in enumerate(template) if word in places]
    needed = ceil(least * len(template) - 1e-9)  # products such as 0.55 * 20 come out a little too high
    if not template or len(present) < needed:
        return None
    # A good place lacks few words, so it has one of the rarest.
    rare = sorted(present, key=lambda i: len(places[template[i]]))[: len(template) - needed + 1]
    room = len(template) // 4 + 1
    best = None
    for start in sorted({place - i for i in rare for place in places[template[i]]}):
        first = max(start - room, 0)
        pairs = align(template, text[first : max(start + len(template) + room, 0)].tolist())
        cover = len(pairs) / len(template)
        if pairs and len(pairs) >= needed and (best is None or cover > best[0]):
            best = (cover, first + pairs[0][1], first + pairs[-1][1] + 1)
    return best


def align(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Positions of words of ``a`` and ``b`` that patience alignment pairs, in order."""
    in_a, in_b = Counter(a), Counter(b)
    where = {word: i for i, word in enumerate(b) if in_b[word] == 1}
    anchors = [(i, where[word]) for i, word in enumerate(a) if in_a[word] == 1 and word in where]
    if not anchors:
        return []
    anchors = longest_rising(anchors)
    out, i, j = [], 0, 0
    for x, y in [*anchors, (len(a), len(b))]:
        out += [(i + p, j + q) for p, q in align(a[i:x], b[j:y])]
        if x < len(a):
            out.append((x, y))
        i, j = x + 1, y + 1
    return out


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers rise."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, y) in enumerate(pairs):
        pile = bisect_left(tops, y)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [y]
        ends[pile : pile + 1] = [k]
    out, k = [], ends[-1]
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]
