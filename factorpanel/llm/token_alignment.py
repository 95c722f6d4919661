"""How the tokens of two tokenizers lie over each other in every text, and which of them go together.

Both tokenizers encode the same bytes, so each token is a range of bytes.  For the start of each token,
``merge_asof`` finds the other tokenizer's token that covers it; the links found in both directions are
all overlaps.  Where tokens of both end at the same byte, a group ends: a shortest stretch that both
encode on their own.  Counted over a whole corpus, the links show which token of one vocabulary stands
for which of the other, for example to carry embeddings over to a new tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorpanel.llm.spark_tools import broadcast_if_small, fresh_name, saved
from factorpanel.llm.text_arrays import text_blocks
from factorpanel.llm.token_counts import byte_letters

#: Columns that :func:`align_tokens` adds.
ALIGNMENT = T.StructType(
    [
        T.StructField("n_a", T.LongType()),
        T.StructField("n_b", T.LongType()),
        T.StructField("n_groups", T.LongType()),
        T.StructField("n_links", T.LongType()),
        T.StructField("groups", T.StringType()),
        T.StructField(
            "links",
            T.ArrayType(T.StructType([T.StructField(x, T.LongType()) for x in ("a", "b", "times")])),
        ),
    ]
)
_LINKS = pa.list_(pa.struct([(x, pa.int64()) for x in ("a", "b", "times")]))

#: Bytes of text whose tokens a task aligns at once; a longer text stands alone.
ALIGNED_BYTES = 1 << 19
_NONE = np.zeros(0, np.int64)


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, text: str = "text") -> DataFrame:
    """The frame without ``text``, with the alignment of its tokens in the columns of :data:`ALIGNMENT`.

    ``tokenizer_a`` is the path, on the driver, of a byte-level ``tokenizers`` file, and ``tokenizer_b``
    that of a ``sentencepiece`` model, which puts a space before each text; so A encodes the text with a
    space before it.  Special tokens are neither added nor recognised in texts.  ``groups`` holds the ids
    of A and B group by group, as in ``1,2|3;4|5,6``, and ``links`` how often each pair of ids overlaps.
    Texts that are NULL or empty, or whose bytes either tokenizer changes, have no tokens: zeros, an empty
    string and no links.  Texts are encoded whole; repeated rows are rows of their own, and an
    empty table gives an empty result.  Columns of the frame named like the new ones are replaced.
    """
    with open(tokenizer_a, encoding="utf-8") as file:
        definition = file.read()
    with open(tokenizer_b, "rb") as file:
        model = file.read()
    docs = docs.drop(*ALIGNMENT.names)
    kept = [i for i, x in enumerate(docs.columns) if x != text]
    names = [*(docs.columns[i] for i in kept), *ALIGNMENT.names]
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(definition, model)
        for batch in batches:
            texts = batch.column(place).cast(pa.large_binary())
            for block in text_blocks(batch.column(place), ALIGNED_BYTES):
                rows = slice(block.first, block.last)
                added = aligner.align([x or b"" for x in texts[rows].to_pylist()])
                own = [batch.column(i)[rows] for i in kept]
                yield pa.RecordBatch.from_arrays([*own, *added], names=names)

    return docs.mapInArrow(run, T.StructType([*(docs.schema.fields[i] for i in kept), *ALIGNMENT.fields]))


def with_link_support(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how well the whole table supports them, in two columns.

    The count of a pair of ids is the number of links that hold it in all rows.  ``n_best`` is the number
    of the row's links whose count is the highest that their B id has, ties included, and ``count_sum``
    the sum of the counts over the row's links.  Both are 0 for a row without links.
    """
    aligned = aligned.drop("n_best", "count_sum")
    row = fresh_name(aligned, "row")
    # Stored with the rows, so that the numbers stay the same whatever is computed again.
    stored = saved(aligned.withColumn(row, F.monotonically_increasing_id()))
    links = stored.select(row, F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("times").alias("count"))
    highest = F.max("count").over(Window.partitionBy("b"))
    counts = broadcast_if_small(saved(counts.withColumn("best", F.col("count") == highest)))
    support = links.join(counts, ["a", "b"]).groupBy(row).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    return stored.drop("links").join(support, row, "left").drop(row).fillna(0, ["n_best", "count_sum"])


class _Side:
    """Sizes and bytes of a vocabulary's tokens, and their ids written out with each sign that may follow."""

    def __init__(self, pieces: list[bytes], last: str) -> None:
        self.pieces = pa.array(pieces, pa.large_binary())
        self.sizes = np.array([len(x) for x in pieces], np.int64)
        self.written = [f"{i}{sign}" for sign in (",", last, "") for i in range(len(pieces))]

    def joined(self, encoded: list[np.ndarray]) -> Iterator[bytes]:
        """The bytes of each text's tokens, one after the other."""
        ids = np.concatenate([*encoded, _NONE])
        data = self.pieces.take(pa.array(ids)).buffers()[2]
        data = data.to_pybytes() if data else b""
        ends = np.concatenate(([0], np.cumsum(self.sizes[ids])))[np.cumsum([0, *map(len, encoded)])].tolist()
        return (data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))


class TokenAligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, definition: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        byte_of = {chr(x): i for i, x in enumerate(byte_letters().tolist())}
        names = {i: x for x, i in self.a.get_vocab(with_added_tokens=False).items()}
        pieces = [bytes(byte_of[x] for x in names.get(i, "")) for i in range(max(names) + 1)]
        self.side_a = _Side(pieces, "|")
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        pieces = [
            bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(pieces)
        ]
        self.side_b = _Side(pieces, ";")
        self.written = pa.array([*self.side_a.written, *self.side_b.written], pa.large_string())

    def align(self, texts: list[bytes]) -> list[pa.Array]:
        """The columns of :data:`ALIGNMENT` for some texts."""
        strings = [x.decode("utf-8", "replace") for x in texts]
        encoded_a = [np.array(x.ids, np.int64) for x in self.a.encode_batch_fast([f" {x}" for x in strings], add_special_tokens=False)]
        encoded_b = [np.array(x, np.int64) for x in self.b.encode(strings, num_threads=1)]
        joined = zip(self.side_a.joined(encoded_a), self.side_b.joined(encoded_b), strict=True)
        for i, (text, both) in enumerate(zip(texts, joined, strict=True)):
            if not text or any(x != b" " + text for x in both):
                encoded_a[i], encoded_b[i] = _NONE, _NONE
        a, b = _tokens(encoded_a, self.side_a), _tokens(encoded_b, self.side_b)
        n = len(texts)
        a["closes"], b["closes"] = _ends_in(a, b), _ends_in(b, a)
        linked_a, linked_b = _overlaps(a, b)
        counts = [np.bincount(x, minlength=n) for x in (a["text"], b["text"], b["text"][b["closes"]], a["text"][linked_a])]
        return [
            *(pa.array(x.astype(np.int64)) for x in counts),
            self._groups(a, b, n),
            self._links(a["text"][linked_a], a["id"][linked_a], b["id"][linked_b], n),
        ]

    def _groups(self, a: dict, b: dict, n: int) -> pa.Array:
        """The ids of each text written out group by group."""
        codes, places = [], []
        for tokens, side, first in ((a, self.side_a, 0), (b, self.side_b, len(self.side_a.written))):
            sign = tokens["closes"].astype(np.int64)
            places.append(2 * (np.cumsum(sign) - sign) + (side is self.side_b))
            if side is self.side_b and len(sign):
                sign[np.append(np.flatnonzero(np.diff(tokens["text"])), len(sign) - 1)] = 2
            codes.append(first + sign * len(side.sizes) + tokens["id"])
        order = np.argsort(np.concatenate(places), kind="stable")
        written = self.written.take(pa.array(np.concatenate(codes)[order]))
        _, offsets, data = written.buffers()
        offsets = np.frombuffer(offsets, np.int64)[: len(written) + 1]
        bounds = np.concatenate(([0], np.cumsum(np.bincount(a["text"], minlength=n) + np.bincount(b["text"], minlength=n))))
        return pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets[bounds].copy()), data).cast(pa.string())

    def _links(self, text: np.ndarray, a: np.ndarray, b: np.ndarray, n: int) -> pa.Array:
        """For each text, its pairs of overlapping ids and how often each occurs."""
        size_a, size_b = len(self.side_a.sizes), len(self.side_b.sizes)
        pairs, times = np.unique((text * size_a + a) * size_b + b, return_counts=True)
        bounds = np.searchsorted(pairs, np.arange(n + 1) * size_a * size_b).astype(np.int32)
        fields = [pairs // size_b % size_a, pairs % size_b, times.astype(np.int64)]
        links = pa.StructArray.from_arrays([pa.array(x) for x in fields], ["a", "b", "times"])
        return pa.ListArray.from_arrays(pa.array(bounds), links).cast(_LINKS)


def _tokens(encoded: list[np.ndarray], side: _Side) -> dict[str, np.ndarray]:
    """Ids of all tokens, the number of the text of each, and its bytes' range in the joined texts."""
    ids = np.concatenate([*encoded, _NONE])
    sizes = side.sizes[ids]
    end = np.cumsum(sizes)
    return {"id": ids, "text": np.repeat(np.arange(len(encoded)), [len(x) for x in encoded]), "start": end - sizes, "end": end}


def _ends_in(tokens: dict, others: dict) -> np.ndarray:
    """Whether each token ends where one of the others does, which closes a group."""
    ends = np.zeros(max(x["end"][-1] if len(x["end"]) else 0 for x in (tokens, others)) + 1, bool)
    ends[others["end"]] = True
    return ends[tokens["end"]]


def _overlaps(a: dict, b: dict) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B token that share bytes, as their places in ``a`` and ``b``.

    The texts' bytes follow one another, so a place in them says which text it belongs to, and a token
    never covers the start of one in another text.
    """
    # The last token that starts no later than each one of the other side.
    b_under = np.searchsorted(b["start"], a["start"], side="right") - 1
    a_over = np.searchsorted(a["start"], b["start"], side="right") - 1
    # Tokens that start together were found from both sides.
    inside = np.flatnonzero(a["start"][a_over] != b["start"])
    return np.concatenate([np.arange(len(b_under)), a_over[inside]]), np.concatenate([b_under, inside])
