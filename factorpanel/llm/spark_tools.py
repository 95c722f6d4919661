"""Small Spark helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorpanel.llm.text_arrays import text_blocks
from factorpanel.session import checkpoint_dir

#: A join side is broadcast only after its rows were counted and are no more than this.
BROADCAST_ROWS = 200_000


def saved(df: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage: write it to the session's shared checkpoint folder.

    Unlike a checkpoint, a written table is computed once, and the planner knows its size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored frame of narrow rows for broadcasting if it has at most ``max_rows`` rows.

    A larger frame is returned as it is, and Spark shuffles the join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_text_columns(df: DataFrame, text: str, measure: Callable, fields: Sequence[str]) -> DataFrame:
    """Add bigint columns that ``measure`` computes from blocks of the text column.

    ``measure`` takes a :class:`~factorpanel.llm.text_arrays.TextBlock` and returns one array
    with a value a text for each of ``fields``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(block) for block in text_blocks(batch[text])]
            if found:
                new = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *fields])

    schema = T.StructType([*df.schema.fields, *(T.StructField(k, T.LongType()) for k in fields)])
    return df.mapInArrow(run, schema)
