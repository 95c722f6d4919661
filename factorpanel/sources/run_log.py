"""A stored table kept as a log of runs, so that a small batch costs a small write.

Each batch is written to a folder of its own, a run.  Readers combine the runs, for example to the latest
version of every key.  Before a new run is written, runs that have grown to a similar size are combined
into one, so their number stays small and every row is rewritten only a few times as the table grows.

A run's name says which batches it covers.  A run that covers others takes their place as soon as it is
complete, which Spark marks when all its files are there; a write that stops part way changes nothing.
A run that another has replaced stays for :data:`KEPT_BATCHES` more batches, for those who still read it.
After that it is deleted if this process wrote it; :func:`replaced_runs` names the others.  A log takes
one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from factorpanel.session import hadoop_path

#: A run is combined with the newer ones when it is at most so many times as large as they are together.
GROWTH = 2
#: Batches for which a replaced run stays readable.
KEPT_BATCHES = 5

# Runs that this process wrote; only these are ever deleted.
_written: set[str] = set()


@dataclass(frozen=True)
class Run:
    """A complete folder of rows that covers batches ``first`` to ``last``."""

    first: int
    last: int
    path: str

    def covers(self, other: Run) -> bool:
        return self.first <= other.first and other.last <= self.last


def _complete_runs(spark: SparkSession, location: str) -> list[Run]:
    files, folder = hadoop_path(spark, location)
    if not files.exists(folder):
        return []
    runs = []
    for name in (status.getPath().getName() for status in files.listStatus(folder)):
        kind, *parts = name.split("-")
        # A "version" holds everything up to its number; stores were kept that way before.
        span = {"run": parts[:2], "version": ["0", *parts[:1]]}.get(kind)
        if span and files.exists(hadoop_path(spark, f"{location}/{name}/_SUCCESS")[1]):
            runs.append(Run(int(span[0]), int(span[1]), f"{location}/{name}"))
    return sorted(runs, key=lambda x: (x.first, -x.last, x.path))


def live_runs(spark: SparkSession, location: str) -> list[Run]:
    """The runs that make up the table, oldest first."""
    live: list[Run] = []
    for run in _complete_runs(spark, location):
        if not any(x.covers(run) for x in live):
            live.append(run)
    return live


def replaced_runs(spark: SparkSession, location: str) -> list[Run]:
    """Complete runs that others replaced more than :data:`KEPT_BATCHES` batches ago."""
    runs, live = _complete_runs(spark, location), live_runs(spark, location)
    newest = max((x.last for x in live), default=0)
    return [x for x in runs if x not in live and any(y.covers(x) and y.last <= newest - KEPT_BATCHES for y in runs if y != x)]


def _size(spark: SparkSession, path: str) -> int:
    files, folder = hadoop_path(spark, path)
    return files.getContentSummary(folder).getLength()


def _write(rows: DataFrame, location: str, first: int, last: int) -> str:
    path = f"{location}/run-{first:010d}-{last:010d}-{uuid.uuid4().hex}"
    _written.add(path)
    rows.write.parquet(path)
    return path


def append(rows: DataFrame, location: str, combined: Callable[[list[Run]], DataFrame]) -> str:
    """Write ``rows`` as the newest run and return its folder; ``combined`` gives the rows of several runs as one."""
    spark = rows.sparkSession
    runs = live_runs(spark, location)
    merged, size = 0, 0
    for run in reversed(runs):
        own = _size(spark, run.path)
        if merged and own > GROWTH * size:
            break
        merged, size = merged + 1, size + own
    if merged > 1:
        _write(combined(runs[-merged:]), location, runs[-merged].first, runs[-1].last)
    number = runs[-1].last + 1 if runs else 0
    path = _write(rows, location, number, number)
    for run in replaced_runs(spark, location):
        if run.path in _written:
            files, folder = hadoop_path(spark, run.path)
            files.delete(folder, True)
            _written.discard(run.path)
    return path
