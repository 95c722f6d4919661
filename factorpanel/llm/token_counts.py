"""Token counts by byte-pair encoding, with the merges of many words applied at once.

A batch's distinct words are split as the tokenizer splits them, and the symbols of all pieces
stand one after the other in one array.  Each round finds the pair of lowest rank in every
piece, merges it in all pieces simultaneously, and sets aside the pieces in which nothing is
left to merge.  The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorpanel.llm.text_arrays import find_words, text_blocks, word_hashes

#: Distinct words whose counts a task remembers from batch to batch.
REMEMBERED_WORDS = 1_000_000

_NO_MERGE = np.iinfo(np.int64).max


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``: tokens of each text, without begin, end or other added tokens.

    ``tokenizer`` is the path, on the driver, of a ``tokenizers`` file with a BPE model on bytes
    that drops white space and upper case.  The file's special tokens count as one token where a text holds them.
    NULL and empty texts have none.  An existing column ``n_tokens`` is replaced.  Texts are
    counted whole, and an empty table gives an empty result.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    docs = docs.drop("n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(definition)
        for batch in batches:
            counts = counter.count(batch[text])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts)], names=[*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())]))


class WordCounter:
    """Counts tokens of texts word by word, each distinct word once."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        tokenizer, parts = Tokenizer.from_str(definition), json.loads(definition)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        pattern = next(x["pattern"]["Regex"] for x in parts["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.pieces = regex.compile(f"{pattern}| ")
        self.encoder = PairMerger(parts["model"])
        special = [re.escape(x["content"]) for x in parts["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.words, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        hashes, bounds, new = [], [np.zeros(1, np.int64)], {}
        for block in text_blocks(texts):
            words = find_words(block)
            own = word_hashes(block, words)
            distinct, where = np.unique(own, return_index=True)
            if len(self.words):
                place = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
                unknown = self.words[place] != distinct
                distinct, where = distinct[unknown], where[unknown]
            data = block.data.tobytes()
            for key, start, end in zip(
                distinct.tolist(), words.starts[where].tolist(), words.ends[where].tolist(), strict=True
            ):
                if key not in new:
                    new[key] = data[start:end]
            hashes.append(own)
            bounds.append(words.bounds[1:] + bounds[-1][-1])
        if new:
            self._learn(new)
        if not hashes:
            return np.zeros(0, np.int64)
        counts = self.counts[np.searchsorted(self.words, np.concatenate(hashes))]
        totals = np.concatenate(([0], np.cumsum(counts)))
        if len(self.words) > REMEMBERED_WORDS:
            self.words, self.counts = self.words[:0], self.counts[:0]
        return np.diff(totals[np.concatenate(bounds)])

    def _learn(self, new: dict[int, bytes]) -> None:
        keys = np.fromiter(new, np.uint64, len(new))
        words = np.concatenate((self.words, keys))
        counts = np.concatenate((self.counts, self._tokens([x.decode("utf-8", "replace") for x in new.values()])))
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]

    def _tokens(self, words: list[str]) -> np.ndarray:
        counts = np.zeros(len(words), np.int64)
        plain, other = ([], []), ([], [])
        for i, word in enumerate(words):
            if "<" in word and (parts := self.special.split(word))[1:]:
                counts[i] = len(parts) - 1
            else:
                parts = (word,)
            for part in parts:
                texts, owners = plain if _PLAIN.fullmatch(part) else other
                texts.append(part)
                owners.append(i)
        # Lower case is all that the normalizer changes in plain words, and both splits agree on them.
        pieces = self.pieces.findall(" ".join(plain[0]).lower())
        breaks = np.fromiter((x == " " for x in pieces), bool, len(pieces))
        owners = np.asarray(plain[1], np.int64)[np.cumsum(breaks)[~breaks]]
        pieces = [x for x in pieces if x != " "]
        data = np.frombuffer("".join(pieces).encode(), np.uint8)
        letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        ends = letters[np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))]
        np.add.at(counts, owners, self.encoder.lengths(data, np.diff(ends, prepend=0)))
        for part, i in zip(*other, strict=True):
            found = [np.frombuffer(x.encode("utf-32-le"), np.uint32) for x, _ in self.split(self.normalize(part))]
            if found:
                sizes = np.array([len(x) for x in found])
                counts[i] += self.encoder.lengths(_BYTE_OF[np.concatenate(found)], sizes).sum()
        return counts


def byte_letters() -> np.ndarray:
    """The character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the characters from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = np.zeros(256, np.int64)
    letters[printable] = printable
    others = np.setdiff1d(np.arange(256), printable)
    letters[others] = 256 + np.arange(len(others))
    return letters


_BYTE_OF = np.zeros(512, np.uint8)
_BYTE_OF[byte_letters()] = np.arange(256)
#: Visible ASCII and Latin letters and signs, without combining marks.
_PLAIN = re.compile("[!-~\u00a1-\u00ac\u00ae-\u024f]*")


class PairMerger:
    """Applies a BPE model's merges to many pieces at once."""

    def __init__(self, model: dict) -> None:
        vocabulary, end = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = [chr(x) for x in byte_letters()]
        self.inner = np.array([vocabulary.get(x, -1) for x in letters])
        self.final = np.array([vocabulary.get(x + end, -1) for x in letters])
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self.size = len(vocabulary)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])

    def lengths(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece; ``data`` holds their bytes, ``sizes`` how many each has."""
        owners = np.repeat(np.arange(len(sizes)), sizes)
        symbols = self.inner[data]
        last = np.cumsum(sizes)[sizes > 0] - 1
        symbols[last] = self.final[data[last]]
        owners, symbols = owners[symbols >= 0], symbols[symbols >= 0]
        ranks = self._ranks(symbols, owners, np.arange(len(symbols)))
        out = np.zeros(len(sizes), np.int64)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owners[1:] != owners[:-1])))
            left = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            over = lowest == _NO_MERGE
            out[owners[starts[over]]] = left[over]
            merge = (ranks == np.repeat(lowest, left)) & (ranks != _NO_MERGE)
            # In a run of equal symbols the pairs overlap; every second one merges, from the left.
            place = np.arange(len(merge))
            merge &= (place - np.maximum.accumulate(np.where(merge, -1, place))) % 2 == 1
            symbols[merge] = self.merged[ranks[merge]]
            stays = ~np.repeat(over, left)
            stays[1:] &= ~merge[:-1]
            symbols, owners, ranks, merge = symbols[stays], owners[stays], ranks[stays], merge[stays]
            changed = np.flatnonzero(merge | np.append(merge[1:], False))
            ranks[changed] = self._ranks(symbols, owners, changed)
        return out

    def _ranks(self, symbols: np.ndarray, owners: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each place, or :data:`_NO_MERGE`."""
        ranks = np.full(len(places), _NO_MERGE)
        inner = np.flatnonzero(places < len(symbols) - 1)
        inner = inner[owners[places[inner]] == owners[places[inner] + 1]]
        keys = symbols[places[inner]] * self.size + symbols[places[inner] + 1]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[found] == keys
        ranks[inner[known]] = self.order[found[known]]
        return ranks
