"""Corpus operators against brute force on small invented texts, odd rows included."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from factorpanel.llm import (
    components,
    decontamination,
    license_scan,
    mixture,
    near_duplicates,
    personal_data,
    quality_rules,
    repeated_passages,
    shards,
    token_counts,
    url_filter,
)

SCHEMA = "doc_id bigint, text string, source string, size string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented documents: random texts, edited copies, repeated rows, NULLs, and a column with a clashing name."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(400)]
    out = []
    for i in range(60):
        text = draw.choices(vocabulary, k=draw.randint(12, 90))
        for j in range(draw.choice([1, 1, 2, 6])):
            copy = list(text)
            for _ in range(j):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            out.append((len(out), " ".join(copy), f"s{i % 3}", "x"))
    odd = [None, "", " \n\t", "one", "One", "two words", "w" * 30_000, "a b " * 5_000]
    out += [(len(out) + i, text, None, None) for i, text in enumerate(odd)]
    return [*out, out[5], (None, "no key here at all", "s1", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_pairs_are_compared_a_few_at_a_time():
    # Made-up texts of 6 MB in all. Each is paired with itself, but every third one with another.
    texts = [" ".join(f"w{i}x{j}" for j in range(900)) for i in range(1_000)]
    others = [texts[i - 1] if i % 3 == 0 else x for i, x in enumerate(texts)]
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts), pa.array(others)], names=["a", "b", "text_a", "text_b"])
    tracemalloc.start()
    found = [x for part in near_duplicates._similar([batch], 2, 80) for x in part["a"].to_pylist()]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [i for i in range(len(texts)) if i % 3]
    assert most < 60 << 20


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for key, text, *_ in rows:
        words = words_of((text or "").lower())
        if key is not None:
            sets[key] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} if words else set()
    lowest = {key: key for key in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = near_duplicates.near_duplicate_groups(docs, shingle_words=2).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        key: (len(x), lowest[key], lowest[key] == key) for key, x in sets.items()
    }


def test_short_texts_are_linked_to_copies_with_words_added(spark):
    draw = random.Random(6)
    texts = []
    for _ in range(100):
        words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(41)]
        texts += [" ".join(words[:33]), " ".join(words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = near_duplicates.near_duplicate_groups(docs, shingle_words=2).collect()
    assert {r.n_shingles for r in got} == {32, 40}
    assert all(r.component_id == r.doc_id // 2 * 2 for r in got)


@pytest.mark.parametrize("block", [1000, 20])
def test_large_groups_of_copies_match_all_pairs(spark, monkeypatch, block):
    """Invented copies of one text: with edits of their own, with edits in common, and pages of one template."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(3000)]
    base = draw.choices(vocabulary, k=100)
    texts = []
    for i in range(500):
        text = list(base)
        if i % 5 == 0:
            text += draw.choices(vocabulary, k=draw.randint(20, 40))
        elif i % 5 == 1:
            text[: 5 * (i % 7)] = vocabulary[: 5 * (i % 7)]
        for _ in range(draw.randint(0, 14)):
            text[draw.randrange(len(text))] = draw.choice(vocabulary)
        texts.append(text)
    sets = [set(zip(x, x[1:], strict=False)) for x in texts]
    lowest = list(range(len(sets)))
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    while any(lowest[a] != lowest[b] for a, b in links):
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id bigint, text string")
    got = near_duplicates.near_duplicate_groups(docs, shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(lowest))
    assert 20 < len(set(lowest)) < 480


def test_components_by_rounds_and_by_one_task(spark, monkeypatch):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40) if i % 10] + [(5, 5)], "a bigint, b bigint")
    want = {i: (i - 1) // 10 * 10 + 1 for i in range(1, 41)}
    assert {r.id: r.component for r in components.connected_components(links).collect()} == want
    monkeypatch.setattr(components, "FEW_LINKS", -1)
    assert {r.id: r.component for r in components.connected_components(links).collect()} == want


def test_benchmark_phrases_are_found_in_several_passes(spark, monkeypatch):
    phrase = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, phrase), (2, "short item"), (3, None), (None, "no id")], "item_id bigint, text string")
    texts = [f"x {phrase} y", " ".join(phrase.upper().split()[3:17]), " ".join(phrase.split()[:12]), "a Short, item! " * 2, "no id", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    want = [(22, 20, ["1"]), (14, 14, ["1"]), (12, 0, []), (6, 4, ["2"]), (2, 2, []), (0, 0, [])]
    for size in (decontamination.PASS_BYTES, 60):
        monkeypatch.setattr(decontamination, "PASS_BYTES", size)
        found = decontamination.benchmark_overlap(docs, items).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in found] == want


def test_personal_data_places(spark):
    # Invented addresses and numbers.
    texts = ["a@b.c_d@e.f x@y", "1.2.3.4 256.1.1.1", "4111 1111 1111 1111 x 4111 1111 1111 1112", "é😀 +1 (017) 555-7713.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = personal_data.mark_personal_data(docs).orderBy("doc_id").collect()
    assert [[(x.kind, x.start, x.end) for x in r.base] for r in found] == [
        [("email", 0, 5), ("email", 5, 11)], [("ip", 0, 7)], [("card", 0, 19)], [("phone", 3, 20)], [],
    ]
    assert found[1].sanitised == "[IP] 256.1.1.1"


def test_places_of_many_values_in_one_text(spark):
    # Invented addresses.
    text = " é😀\n".join(f"{'x' * (i % 7)}user{i}@host.org" for i in range(200))
    docs = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string"))
    want = [(*x.span(), x.group()) for x in re.finditer(r"[a-z0-9]+@host\.org", text)]
    assert [(x.start, x.end, x.value) for x in docs.first().base] == want


def test_terms_that_always_stand_beside_a_value_are_marked(spark):
    # An invented name and number.
    texts = [f"Ask Zebulon at +1 555 123 4567 about item {chr(97 + i) * 5}" for i in range(8)] + ["Ask at noon about item"] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = {x.value for r in personal_data.mark_personal_data(docs).collect() for x in r.spans if x.kind == "term"}
    assert spans == {"Zebulon"}


def test_terms_in_copied_lines_are_marked(spark):
    # An invented name and number.
    texts = [f"Ask Zebulon at +1 555 123 4567 about item {chr(97 + i) * 5}" for i in range(5)] * 20 + ["Ask at noon about item"] * 400
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = {x.value for r in personal_data.mark_personal_data(docs).collect() for x in r.spans if x.kind == "term"}
    assert spans == {"Zebulon"}


def test_terms_beside_a_value_in_few_lines_are_marked(spark):
    # Invented names, numbers and filler words.
    draw = random.Random(5)
    filler = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    lines = [" ".join(draw.choices(filler, k=8)) for _ in range(6_000)]
    people = {"Li": 2, "Zebulon": 3, "Ottoline": 4}
    for place, (name, times) in enumerate(people.items()):
        lines += [f"{name} {draw.choice(filler)} +1 555 123 456{place} {draw.choice(filler)}" for _ in range(times)]
    lines += ["Onceonly +1 555 765 4321", *(f"Everywhere {x}" for x in filler), "Everywhere +1 555 123 4560"]
    draw.shuffle(lines)
    texts = ["\n".join(lines[i : i + 10]) for i in range(0, len(lines), 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = [x.value for r in personal_data.mark_personal_data(docs).collect() for x in r.spans if x.kind == "term"]
    assert Counter(spans) == people


def test_token_counts_equal_the_tokenizer(rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [r[1] or "" for r in rows] + ["don't I'LL 123 4,5!!", "a<|endoftext|>b", "Ünḯ é x y 漢字 😀", "aaaaaaa" * 9]
    with open(path, encoding="utf-8") as file:
        got = token_counts.WordCounter(file.read()).count(pa.array(texts))
    want = [len(x.ids) for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert got.tolist() == want


def test_shards_are_even_and_hold_the_mixture(docs, rows):
    got = shards.interleaved_shards(docs, n_shards=4).collect()
    places = Counter((r.shard, r.slot) for r in got)
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(places) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all((s, slot) in places for s, n in sizes.items() for slot in range(n))
    mixture_of = Counter((r.source, r.shard) for r in got)
    for source in ("s0", "s1", "s2"):
        counts = [mixture_of[source, s] for s in range(4)]
        assert max(counts) - min(counts) <= 2
    again = shards.interleaved_shards(docs.repartition(5, "text"), n_shards=4)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_quality_measures(docs, rows):
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    for key, text, *_ in rows:
        words = words_of(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert (got[key].n_words, got[key].word_chars, got[key].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_hosts_are_judged_by_shrunken_rates(spark):
    rows = [("bad", i % 10 > 0) for i in range(200)] + [("good", i % 10 == 0) for i in range(2000)] + [("new", True)]
    frame = spark.createDataFrame(rows, "host string, failed boolean")
    assert [r.host for r in quality_rules.rejected_hosts(frame, "host").collect()] == ["bad"]


def test_mix_meets_targets_and_limits(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(1, 50), f"s{min(i % 7, 2)}", None) for i in range(3000)]
    got = mixture.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    for source in ("s0", "s1", "s2"):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.copies * int(r["size"]) for r in own) - own[0].target) <= 50
        assert max(r.copies for r in own) <= 3


def test_mix_sends_decisions_to_the_texts(spark):
    rows = [(i, "w " * (i % 9), f"s{i % 3}", None) for i in range(300)]
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = mixture.mix_sources(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def shared_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Words for each source by weight; what a source can't take goes to those that can, again and again."""
    weight = {name: weights[i % len(weights)] for i, name in enumerate(sorted(sizes, key=lambda x: (x is None, x)))}
    targets, free = {}, set(sizes)
    while free:
        left = sum(sizes.values()) - sum(targets.values())
        share = left / sum(weight[name] for name in free)
        full = {name for name in free if weight[name] * share > most * sizes[name]}
        targets |= {name: most * sizes[name] if name in full else weight[name] * share for name in full or free}
        free -= full or free
    return targets


def test_mix_makes_up_for_very_long_texts(spark):
    draw = random.Random(4)
    lengths = [("a", 4_000), ("b", 9_000), (None, 700)]
    lengths += [(draw.choice(["a", "b", "b", "c", "c", "c", None]), draw.randint(1, 60)) for _ in range(900)]
    lengths += [("big", draw.choice([3, 40, 900])) for _ in range(6_000)] + [("big", 60_000)]
    rows = [(i, "w " * n, source, None) for i, (source, n) in enumerate(lengths)]
    got = mixture.mix_sources(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "source", "size", "target", "copies")
    sizes, taken = Counter(), Counter()
    for row in got.collect():
        assert int(row["size"]) == lengths[row.doc_id][1] and 0 <= row.copies <= 3
        sizes[row.source] += int(row["size"])
        taken[row.source] += row.copies * int(row["size"])
    for source, target in shared_targets(sizes).items():
        assert abs(taken[source] - target) <= 1


def test_license_notices_with_changes(spark):
    # Invented sentences around common notices.
    texts = ["The code. Released under the MIT License. Thanks", "licensed under the new Apache License version 2.0", "the under license", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = license_scan.license_notices(docs).orderBy("doc_id").collect()
    assert [[x.name for x in r.licenses] for r in found] == [["MIT"], ["Apache-2.0"], [], []]


def test_license_notice_whose_missing_word_stands_elsewhere(spark):
    # Invented sentences around a common notice.
    text = "Version two was released in May after a long wait by all who use it. Licensed under the MIT License"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    (found,) = license_scan.license_notices(docs).collect()
    assert [(x.name, x.coverage, x.first, x.end) for x in found.licenses] == [("MIT", 0.8, 16, 20)]


def test_passage_within_longer_text_is_found(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(3000)]
    sentence = lambda: " ".join(draw.choices(words, k=11)) + "."
    passage = " ".join(sentence() for _ in range(6))
    texts = [f"{sentence()} {sentence()} {passage} {sentence()}" for _ in range(3)] + [f"{sentence()} {sentence()}", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = repeated_passages.repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.first, r.end, r.removed) for r in found] == [(0, 22, 88, False), (1, 22, 88, True), (2, 22, 88, True)]


@pytest.mark.parametrize("mark", [(3, "!!"), (70, "."), (10**6, "")], ids=["short", "long", "none"])
def test_every_copied_run_of_over_50_words_is_found(spark, mark):
    draw = random.Random(4)
    every, sign = mark

    def text(n):
        return ["".join(draw.choices("abcdefgh", k=6)) + sign * (i % every == every - 1) for i in range(n)]

    texts = []
    for _ in range(100):
        run = text(51)
        texts += [" ".join(text(draw.randint(0, 60)) + run + text(draw.randint(0, 60))) for _ in range(2)]
    docs = spark.createDataFrame([*enumerate(texts), (200, " ".join(text(300)))], "doc_id bigint, text string")
    found = repeated_passages.repeated_passages(docs).collect()
    assert sorted(r.doc_id for r in found) == list(range(200))
    assert all(27 <= r.n_words <= r.end - r.first <= 51 and r.removed == (r.doc_id % 2 == 1) for r in found)


def test_all_similar_sentences_are_linked(spark):
    draw = random.Random(5)
    text = lambda n: ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]
    common, texts = text(8), []
    for _ in range(150):
        own = text(12)  # a pair shares 16 of 20 shingles, and 4 with all others
        texts += [" ".join([*text(2), *own, *common]), " ".join([*own, *common, *text(2)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kinds = docs.selectExpr("doc_id AS id", "text")
    pieces = kinds.mapInArrow(lambda x: repeated_passages._pieces(x, 80), f"{repeated_passages._PLACE}, keys array<bigint>")
    classes = repeated_passages._similar_classes(kinds, pieces.select("piece", "keys"), 80)
    found = pieces.select("id", "piece").join(classes, "piece").collect()
    groups = {}
    for r in found:
        groups.setdefault(r["class"], set()).add(r.id)
    assert sorted(map(sorted, groups.values())) == [[2 * i, 2 * i + 1] for i in range(150)]


def test_urls_by_rule_and_by_classifier(spark):
    urls = ["http://a.NET/x", "http://a.example.net/en/1", "http://net", None, "nonsense", "http://big-casino.example.com/fr/3", "http://old-library.example.com/fr/3"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = url_filter.filter_urls(pages, [("net/", "block"), ("example.net/en/", "allow")], url_filter.example_urls(spark))
    found = found.orderBy("page_id").collect()
    assert [r.rule for r in found] == ["net/", "example.net/en/", None, None, None, None, None]
    assert (found[0].host, found[0].path, found[2].path, found[4].host) == ("a.net", "/x", "", "")
    assert [r.verdict for r in found][-2:] == ["block", "allow"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert near_duplicates.near_duplicate_groups(empty).isEmpty()
    assert decontamination.benchmark_overlap(empty, items).isEmpty()
    assert personal_data.mark_personal_data(empty).isEmpty()
    assert shards.interleaved_shards(empty).isEmpty()
    assert quality_rules.judge_documents(empty).isEmpty()
    assert mixture.mix_sources(empty).isEmpty()
    assert license_scan.license_notices(empty).isEmpty()
    assert repeated_passages.repeated_passages(empty).isEmpty()


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, tmp_path):
    import corpus_pipeline

    items = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(20)))], "item_id bigint, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    counts = [docs.count()]
    frame = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        frame = stage(spark, frame, str(tmp_path))
        assert frame.columns == docs.columns
        counts.append(frame.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 50
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard", "slot"] and not result.isEmpty()
