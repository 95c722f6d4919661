"""Session settings and shared storage locations.

Stored tables live under the session's ``spark.sql.warehouse.dir`` and lineage is cut
with reliable checkpoints under ``spark.checkpoint.dir``; on a cluster both name shared
storage.  Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the panel workloads: adaptive execution re-plans joins from
# runtime sizes (that is the size check behind every broadcast), coalesces small
# shuffle partitions and splits skewed ones.  The web UI stays off for batch runs;
# pass {"spark.ui.enabled": "true"} to turn it on.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "factorpanel", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse location, where stored tables are written."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, checkpoints go to ``_checkpoints`` inside the
    warehouse, which is shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by ``keys`` into as many partitions as the session shuffles into.

    Adaptive execution merges the partitions of other shuffles up to a size that holds millions of
    narrow rows.  With their number fixed, a task that sorts or groups its rows needs little memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def source_tag(path: str) -> str:
    """Short stable tag of an input location, used to name state kept for that input."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def stored_location(spark: SparkSession, *parts: str) -> str:
    """A location for a stored table under the warehouse."""
    return _join(warehouse_dir(spark), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """The stable checkpoint folder named in ``spark.checkpoint.dir``, or ``_checkpoints`` in the warehouse.

    Unlike the per-application folder that reliable checkpoints use, this location is
    the same in every run.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return configured or _join(warehouse_dir(spark), "_checkpoints")


def stream_checkpoint_location(feed: str, store: str) -> str:
    """Streaming checkpoint of the query that applies ``feed`` to ``store``.

    It lies inside the store, so the progress recorded always belongs to the rows it describes:
    a store that is new, or was lost, starts from the beginning of the feed.
    """
    return _join(store, "_progress", source_tag(feed))


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as that system's object."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found
