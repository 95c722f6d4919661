"""Phrase mining, vector search and token alignment against brute force on small invented rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from factorpanel.llm import phrase_mining, token_alignment, vector_search


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda x: x[0].lower(), text)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in three languages with recurring phrases, odd separators, empty and long texts, and a repeated row."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdé", k=draw.randint(1, 5))) for _ in range(60)]
    phrases = [" ".join(draw.choices(vocabulary, k=3)) for _ in range(8)]
    rows = []
    for i in range(150):
        parts = [draw.choice(phrases) if draw.random() < 0.3 else draw.choice(vocabulary) for _ in range(draw.randint(5, 60))]
        text = "".join(x + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for x in parts)
        rows.append((text.title() if i % 9 == 0 else text, ["en", "de", None][i % 3]))
    return [*rows, rows[0], (None, "en"), ("", "de"), (" ., ", "xx"), ("one two " * 3_000, "en"), ("w" * 20_000, None)]


def brute_phrases(rows, max_words, least, covered, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in range(1, max_words + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i : i + k]] = max(around[p[i : i + k]], a)
        ranked = []
        for p, a in frequent.items():
            if 100 * around[p] < covered * a:
                cuts = [(10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("max_words", "least", "top"), [(3, 10, 2000), (4, 4, 25)])
def test_phrases_match_counting_everything(spark, texts, max_words, least, top):
    docs = spark.createDataFrame([(*x, 1) for x in texts], "text string, lang string, rank int").repartition(5)
    found = phrase_mining.mine_phrases(docs, max_words=max_words, least=least, top=top)
    expected = brute_phrases(texts, max_words, least, 50, top)
    assert len(expected) > 20
    assert sorted(tuple(x) for x in found.collect()) == expected


def test_phrases_that_share_a_counter_are_counted_whole(spark):
    # "addg full" and "white house" share a counter, which is marked long before the made-up word "addg" is frequent.
    common = ["white house, full moon"] * 60
    rows = [(x, "en") for x in common]
    for i, times in enumerate((3, 3, 4)):
        rows[i] = (", ".join([common[0]] + ["addg full moon"] * times), "en")
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    found = sorted(tuple(x) for x in phrase_mining.mine_phrases(docs).collect())
    assert "addg full moon" in [x[2] for x in found]
    assert found == brute_phrases(rows, 3, 10, 50, 2000)


def test_a_rare_phrase_with_a_full_counter_is_not_passed_on(spark):
    # "addg full" and "white house" share a counter; "addg" is made up.
    rows = [("white house, addg, full, " * 20 + "addg full, " * 3, "en")]
    found = phrase_mining.phrase_counts(spark.createDataFrame(rows, "text string, lang string"), max_words=3).collect()
    assert {x.phrase: x.a for x in found if x.length} == {"white": 20, "house": 20, "addg": 23, "full": 23, "white house": 20}


def test_phrases_of_an_empty_table(spark):
    assert phrase_mining.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_lists_are_read_for_many_queries_at_once_and_seldom_to_the_end(monkeypatch):
    monkeypatch.setattr(vector_search, "STOPS", (0.75,))
    draws = np.random.default_rng(4)
    centers = draws.normal(0, 60, (40, 32))
    vectors = np.floor(centers[draws.integers(0, 40, 4_000)] + draws.normal(0, 20, (4_000, 32))).astype(np.int64)
    ids = np.arange(4_000)
    found = list(vector_search.SortedLists(ids, vectors).best(ids[::20], vectors[::20], 5))
    assert len(found) == 200
    for query_id, best, scores in found:
        products = vectors @ vectors[query_id]
        others = np.delete(ids, query_id)
        expected = others[np.lexsort((others, -products[others]))[:5]]
        assert best.tolist() == expected.tolist()
        assert scores.tolist() == products[expected].tolist()
    left = vector_search.SortedLists(ids, vectors)._read(vectors[::20].astype(float), ids[::20], 5)
    assert max(len(rows) for _, rows in left) <= vector_search.SETTLED


def test_best_matches_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 900)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 30)
    draw = np.random.default_rng(1)
    vectors = [x.tolist() for x in draw.normal(0, 0.2, (2_500, 12)).astype(np.float32)]
    vectors[100:140] = [vectors[100]] * 40  # ties
    rows = list(enumerate(vectors))
    scaled = np.floor(256 * np.array(vectors)).astype(np.int64)
    odd = [(9_000, None), (9_001, [None] * 12), (9_002, [float("nan")] * 12), (9_003, [float("-inf")] * 12), (None, vectors[0]), rows[0]]
    df = spark.createDataFrame([(*x, "a") for x in rows + odd], "vec_id bigint, embedding array<float>, score string")
    found = vector_search.best_matches(df, df.where("vec_id % 50 = 0"), k=5).collect()
    expected = []
    for query in range(0, len(rows), 50):
        scores = scaled @ scaled[query]
        order = [i for i in np.lexsort((np.arange(len(rows)), -scores)).tolist() if i != query][:5]
        expected += [(query, rank, i, int(scores[i])) for rank, i in enumerate(order, 1)]
    assert sorted(tuple(x) for x in found) == expected


def test_matches_of_few_other_and_huge_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [-1.0, 0.5]), (2, [3.0]), (3, [1e30, 1e30]), (4, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {(x.query_id, x.rank): (x.id, x.score) for x in vector_search.best_matches(df, df, scale=1).collect()}
    largest = 2**63 - 1
    assert found == {
        (0, 1): (3, largest),
        (0, 2): (1, -1),
        (1, 1): (0, -1),
        (1, 2): (3, -largest),
        (3, 1): (0, largest),
        (3, 2): (1, -largest),
    }
    assert vector_search.best_matches(df.limit(0), df.limit(0)).count() == 0


def vocabulary_files() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_alignment(text, a, b, bytes_a, bytes_b):
    """Groups and links of one text, token by token."""
    if not text:
        return "", []
    ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)]
    parts = [[names[i] for i in own] for names, own in zip((bytes_a, bytes_b), ids, strict=True)]
    if any(b"".join(x) != f" {text}".encode() for x in parts):
        return "", []
    ranges = []
    for own in parts:
        ends = np.cumsum([len(x) for x in own]).tolist()
        ranges.append(list(zip([0, *ends[:-1]], ends, strict=True)))
    links = [(ids[0][i], ids[1][j]) for i, x in enumerate(ranges[0]) for j, y in enumerate(ranges[1]) if x[0] < y[1] and y[0] < x[1]]
    groups, last = [], 0
    for end in sorted({x[1] for x in ranges[0]} & {x[1] for x in ranges[1]}):
        inside = [[str(i) for i, x in zip(ids[k], ranges[k], strict=True) if last < x[1] <= end] for k in (0, 1)]
        groups.append("|".join(",".join(x) for x in inside))
        last = end
    return ";".join(groups), links


def test_alignment_matches_comparing_all_tokens(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    path_a, path_b = vocabulary_files()
    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    aligner = token_alignment.TokenAligner(open(path_a, encoding="utf-8").read(), open(path_b, "rb").read())
    bytes_a, bytes_b = aligner.side_a.pieces.to_pylist(), aligner.side_b.pieces.to_pylist()
    decode = decoders.ByteLevel().decode
    assert all(decode([a.id_to_token(i)]) == bytes_a[i].decode("utf-8", "replace") for i in range(0, 50_000, 97))

    # Made-up texts, with strings that look like special tokens
    texts = [
        "A plain sentence, with interoperability.", "Ünïcode – 漢字 🎉 and\n\nlines\t tabs  and   spaces", "<|endoftext|> <s> </s> <unk>",
        None, "", " ", "▁ looks like a space", "x" * 500, "1234567890 3.14", "A plain sentence, with interoperability.", " é",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_a int, text string").withColumnRenamed("n_a", "id").selectExpr("*", "'x' AS row", "1 AS best")
    aligned = token_alignment.align_tokens(docs, path_a, path_b)
    expected = {i: brute_alignment(x, a, b, bytes_a, bytes_b) for i, x in enumerate(texts)}
    assert {x.id: x.groups for x in aligned.collect()} == {i: groups for i, (groups, _) in expected.items()}
    assert sum(not groups for groups, _ in expected.values()) < 6

    counts = Counter(x for _, links in expected.values() for x in links)
    highest = Counter()
    for (_, y), count in counts.items():
        highest[y] = max(highest[y], count)
    found = {x.id: (x.n_links, x.n_best, x.count_sum) for x in token_alignment.with_link_support(aligned).collect()}
    assert found == {
        i: (len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        for i, (_, links) in expected.items()
    }
    assert token_alignment.with_link_support(token_alignment.align_tokens(docs.limit(0), path_a, path_b)).count() == 0
