"""The observation feed applied as a stream to the stored table of current values.

Files of the feed are read as a Structured Streaming file source in arrival order;
each micro-batch is upserted into the store with
:func:`factorpanel.sources.current_store.merge_observations` inside
``foreachBatch``.  Progress is checkpointed; after a stop the query resumes from
the last committed batch.  A batch that was applied but not yet committed when the
query stopped is applied again on restart, which changes nothing because the merge
is idempotent, so no row is lost or counted twice.

No watermark is used: a late row of any age still replaces an older version, and a
row older than the stored version changes nothing, because the merge keeps the
latest ``revised_at`` regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from factorpanel.session import hadoop_path
from factorpanel.sources.current_store import merge_observations
from factorpanel.sources.schemas import OBSERVATIONS


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, through the Hadoop file system of the session."""
    files, found = hadoop_path(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def start_observation_merge(
    spark: SparkSession,
    feed_path: str,
    store_location: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that applies the feed at ``feed_path`` to the store.

    ``feed_path`` is a folder of Parquet files or a single Parquet file.  With
    ``available_now`` the query processes everything present and then stops, which
    suits scheduled runs; otherwise it keeps polling for new files.
    """
    reader = spark.readStream.schema(OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, feed_path):
        stream = reader.parquet(feed_path)
    else:
        parent, _, name = feed_path.rstrip("/").rpartition("/")
        stream = reader.option("pathGlobFilter", name).parquet(parent)

    def apply_batch(batch, _batch_id):
        merge_observations(batch, store_location)

    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
