"""Words of Arrow text columns as numpy arrays.

An Arrow batch keeps all its texts in one byte buffer.  The functions here find words in
that buffer and hash words and word windows with array operations, a few megabytes of
text at a time, so a task needs memory for one block (or for its longest single text).
NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1 << 12

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0xD1342543DE82EF95)


def byte_class(separators: bytes) -> np.ndarray:
    """Lookup table of 256 flags: true for the bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_class(b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class TextBlock:
    """Texts of rows ``first`` to ``last`` of a batch: their bytes and the offsets between them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return self.last - self.first


@dataclass
class Words:
    """Byte ranges of the words of a block, and the number of the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a text column into blocks of at most ``max_bytes``; a longer text is a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + BLOCK_TEXTS, len(column))
        yield TextBlock(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(block: TextBlock, inside: np.ndarray = SPACED) -> Words:
    """The words of a block; ``inside`` is a :func:`byte_class`."""
    flags = inside[block.data]
    if not len(flags):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(block.n_texts + 1, np.int64))
    opens, closes = flags.copy(), flags.copy()
    opens[1:] &= ~flags[:-1]
    closes[:-1] &= ~flags[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(flags))]
    opens[edges] = flags[edges]
    closes[edges - 1] = flags[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every input bit affects every output bit."""
    out = values + _GOLDEN
    out ^= out >> np.uint64(30)
    out *= _MIX_1
    out ^= out >> np.uint64(27)
    out *= _MIX_2
    out ^= out >> np.uint64(31)
    return out


_LETTERS = mix(np.arange(1 << 14, dtype=np.uint64))


def word_hashes(block: TextBlock, words: Words, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the words; with ``lower``, A-Z count as a-z."""
    lengths = words.ends - words.starts
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum()), dtype=np.int64) - np.repeat(first, lengths)
    letters = block.data[place + np.repeat(words.starts, lengths)]
    letters = (_LOWER[letters] if lower else letters) + (place << 8)
    if lengths.max() <= len(_LETTERS) >> 8:
        values = _LETTERS[letters]
    else:
        values = mix(letters.astype(np.uint64))
    return mix(np.add.reduceat(values, first))


def window_hashes(hashes: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` consecutive words and the position of their first word.

    A text with fewer words, but not none, has one window: all its words.
    """
    counts = words.counts
    left = np.repeat(words.bounds[1:], counts) - np.arange(len(hashes))
    whole = np.repeat((counts > 0) & (counts < width), counts)
    starts = np.flatnonzero((left >= width) | (whole & (left == np.repeat(counts, counts))))
    sizes = np.minimum(left[starts], width)
    values = np.zeros(len(starts), np.uint64)
    for step in range(width):
        within = sizes > step
        if within.all():
            values = values * _STEP + hashes[starts + step]
        else:
            values[within] = values[within] * _STEP + hashes[starts[within] + step]
    return mix(values + sizes.astype(np.uint64)), starts


def distinct_sets(hashes: np.ndarray, owners: np.ndarray, n_sets: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each set, one after the other, and the bounds between the sets.

    A value keeps its upper 52 bits; the set's number takes the place of the rest (a block
    has at most 4,096 texts), so one sort orders all sets.
    """
    keys = np.sort((owners.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    bounds = np.searchsorted(keys, np.arange(n_sets, dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), np.append(bounds, len(keys))
