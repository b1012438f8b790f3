"""Start streams whose output is written exactly once. Progress is kept inside the output folder.

Without an `interval` a stream works off what has arrived and stops; with one, such as "1 minute", it
keeps running.

A stream's first run cuts its state into `state_partitions` for good, and every batch then writes files for each.
The default is the session's shuffle setting, which may be sized for far larger jobs. State is kept in RocksDB
unless the session names another store.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trialmart.session import STATE_SETTINGS, temporary_setting
from trialmart.sources.scratch import scratch_scope
from trialmart.sources.store import Draft, Store

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    writer.option("checkpointLocation", f"{folder}/_progress")
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    settings = {
        key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
    }
    if state_partitions:
        settings[_SHUFFLE_PARTITIONS] = state_partitions
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(temporary_setting(spark, key, value))
        return triggered_writer.start()


def append_to_folder(
    stream_df: DataFrame,
    folder: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append the stream's rows to a Parquet table."""
    writer = stream_df.writeStream.format("parquet").option("path", folder)
    return _start_query(
        stream_df.sparkSession, writer, folder, interval, state_partitions
    )


def update_store(
    stream_df: DataFrame,
    store: Store,
    update_fn: Callable[[Draft, DataFrame], None],
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to the store as one commit. The commit records the batch id, so replays are idempotent."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        # Check the query id: batch ids restart if the checkpoint is lost, so new batches would be mistaken for replays.
        stream_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if draft.marks.setdefault("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"the tables in {store.root} do not belong to the progress that is saved there"
            )
        if batch_id <= draft.marks.get("batch_id", -1):
            # Consume the replayed batch anyway, since Spark commits a batch's state only when its rows are read.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            update_fn(draft, batch_df)
            draft.marks["batch_id"] = batch_id
            draft.commit()

    return _start_query(
        store.spark,
        stream_df.writeStream.foreachBatch(commit_batch),
        store.root,
        interval,
        state_partitions,
    )
