"""A corpus pipeline: from raw documents to shards of a clean, deduplicated, mixed training set.

Each stage takes the documents its predecessor kept and returns documents with the same columns;
the last one adds the shard and the place in it.  :func:`run` writes the result of each stage, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.llm.decontamination import benchmark_overlap
from factorpanel.llm.mixture import mix_sources
from factorpanel.llm.near_duplicates import near_duplicate_groups
from factorpanel.llm.quality_rules import judge_documents
from factorpanel.llm.shards import interleaved_shards
from factorpanel.llm.spark_tools import broadcast_if_small, saved
from factorpanel.session import checkpoint_root


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_documents(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; one row for each id."""
    copies = near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    docs = docs.join(broadcast_if_small(saved(copies)), "doc_id", "left_anti").select(*docs.columns)
    again = saved(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    again = broadcast_if_small(again)
    once = docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return docs.join(again, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that aren't made of benchmark passages to a twentieth or more."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return benchmark_overlap(docs, benchmark).where("NOT contaminated").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    mixed = mix_sources(docs)
    return mixed.withColumn("copies", F.explode(F.expr("array_repeat(1, CAST(copies AS int))"))).select(*docs.columns)


def cut_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their shard and slot."""
    return interleaved_shards(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mix", mix),
    ("shards", cut_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; results go to a new folder in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
