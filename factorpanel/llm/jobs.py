"""The corpus operators applied to stored tables: one function per job, of (spark, root).

``root`` is the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.llm import (
    decontamination,
    license_scan,
    mixture,
    near_duplicates,
    personal_data,
    phrase_mining,
    quality_rules,
    repeated_passages,
    shards,
    token_alignment,
    token_counts,
    url_filter,
    vector_search,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, by two-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), shingle_words=2)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality_rules.judge_documents(_table(spark, root, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix by target weights takes from every document."""
    mixed = mixture.mix_sources(_table(spark, root, "documents").select("doc_id", "source", "text"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document, with as many rows in each of eight shards."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shards.interleaved_shards(docs, n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 2,048 tokens.

    ``tokenizer`` is a path; by default, ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    counted = token_counts.count_tokens(docs, path)
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


#: Hosts and paths that are decided by hand.
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def filtered_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl every page, by rules and, where none fits, by what they have in common."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    pages = url_filter.filter_urls(pages, URL_RULES, url_filter.example_urls(spark))
    return pages.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data, and of terms that reveal it, in every document."""
    marked = personal_data.mark_personal_data(_table(spark, root, "documents").select("doc_id", "text"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [
        F.expr(f"CAST(size(filter(base, x -> x.kind = '{kind}')) AS bigint)").alias(f"n_{kind}")
        for kind in personal_data.PATTERNS
    ]
    return marked.select(
        "doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document: their names, and the best coverage of a template."""
    found = license_scan.license_notices(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.array_join("licenses.name", ",").alias("licenses"), F.array_max("licenses.coverage").alias("coverage"))


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that documents share with others."""
    return repeated_passages.repeated_passages(_table(spark, root, "documents"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that hold together best."""
    return phrase_mining.mine_phrases(_table(spark, root, "documents").select("text", "lang"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the highest inner products for every fiftieth one."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "embedding")
    found = vector_search.best_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.withColumnRenamed("id", "vec_id")


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document, and how usual those links are.

    ``tokenizers`` is the folder of the tokenizers' files; by default, the one that TOKENIZER_DIR names.
    """
    docs, folder = _table(spark, root, "documents").select("doc_id", "text"), tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_tokens(
        docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = token_alignment.with_link_support(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
