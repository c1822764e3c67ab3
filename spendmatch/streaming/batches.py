"""Micro-batch streaming helpers with exactly-once semantics.

Delivery data can arrive months late and must still be counted, so a watermark could never evict state. These
jobs therefore keep their state in tables, where it is partitioned and pruned, rather than on the executors.
Spark replays an unfinished batch with the same rows and batch ID, and the tables record the batch IDs
they have applied, which makes writes idempotent.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from spendmatch.sources.append_table import (
    get_commit_markers_dir,
    is_append_table,
    read_loads,
)
from spendmatch.sources.folders import Location, limit_listing_parallelism
from spendmatch.sources.scratch import scratch_scope
from spendmatch.sources.upsert_table import ChangeId, UpsertTable, is_upsert_table

# Maximum number of files or loads per micro-batch when processing a backlog.
FILES_PER_BATCH = 20_000
LOADS_PER_BATCH = 30

# By default, Spark ignores new files that are more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"

BatchHandler = Callable[[DataFrame, ChangeId], object]


def watch(
    spark: SparkSession, folder: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a file stream reader with an optional per-batch file limit. Raise if the folder does not exist."""
    Location(spark, folder).require()
    limit_listing_parallelism(spark)
    reader = spark.readStream.options(path=folder, maxFileAge=_MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read a folder of Parquet files as a streaming DataFrame."""
    if is_upsert_table(spark, folder):
        raise ValueError(
            f"{folder} rewrites its rows, so a stream would count them more than once"
        )
    return (
        watch(spark, folder)
        .format("parquet")
        .schema(schema)
        .load()
        .select(*schema.names)
    )


def _get_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Get or create the stream ID. It is stored in the checkpoint, so batch IDs never reset under the same ID."""
    checkpoint_dir = Location(spark, checkpoint)
    if not (checkpoint_dir / "stream-name").exists():
        checkpoint_dir.publish("stream-name", f"stream-{uuid4().hex[:12]}")
    return (checkpoint_dir / "stream-name").read_text()


def validate_table_ownership(table: UpsertTable, checkpoint: str) -> None:
    """Raise if another job or checkpoint built the table, since adding to its aggregates would double-count rows."""
    if (
        table.folders()
        and _get_stream_id(table.spark, checkpoint) not in table.applied_changes()
    ):
        raise ValueError(
            f"{table.path} was not built by the stream that is checkpointed in {checkpoint}"
        )


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch, triggered by an interval such as ``"5 minutes"`` or else ``availableNow``."""
    stream_id = _get_stream_id(stream_df.sparkSession, checkpoint)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, ChangeId(stream_id, batch_id))

    writer = stream_df.writeStream.foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def start_table_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` on new rows in a Parquet folder or in an append table written by the load jobs.

    Append tables are streamed through their commit markers, so partial output from interrupted loads is never read.
    """
    if not is_append_table(spark, source):
        return start_foreach_batch(
            read_parquet_stream(spark, source, schema), checkpoint, handler, every
        )

    def process_loads(loads_df: DataFrame, change_id: ChangeId) -> None:
        handler(
            read_loads(
                spark,
                source,
                schema,
                [load_name for (load_name,) in loads_df.collect()],
            ),
            change_id,
        )

    commit_markers_df = (
        watch(spark, get_commit_markers_dir(spark, source).text, LOADS_PER_BATCH)
        .format("text")
        .load()
    )
    return start_foreach_batch(commit_markers_df, checkpoint, process_loads, every)
