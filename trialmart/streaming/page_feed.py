"""Incrementally load arriving pages into the six registry tables, with one commit per micro-batch.

Regardless of arrival order, the result matches a full refresh, except that ids are assigned in load order and
then stay stable. The stored tables are bucketed, so a micro-batch never shuffles them. Every micro-batch adds
files; run `upkeep.compact` between runs when small files accumulate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trialmart.plans.load import PAGES_PER_COMMIT, stage_pages
from trialmart.sources.pages import filter_page_files, read_empty_pages, stream_pages
from trialmart.sources.store import Draft, Store
from trialmart.sources.tables import repartition_small_scan
from trialmart.streaming.sinks import update_store


def follow_pages(
    folder: str,
    store: Store,
    pages_per_batch: int = PAGES_PER_COMMIT,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads page files as they arrive in a folder."""
    # Without a trigger interval Spark lists the folder once for all batches, so list the empty files once too.
    initial_empty_pages_df = None if interval else read_empty_pages(store.spark, folder)

    def load_batch(draft: Draft, pages_df: DataFrame) -> None:
        # A zero-byte file triggers a batch but produces no row; it still has to be quarantined.
        empty_pages_df = (
            read_empty_pages(store.spark, folder)
            if interval
            else initial_empty_pages_df
        )
        stage_pages(draft, empty_pages_df.unionByName(pages_df))

    return update_store(
        stream_pages(store.spark, folder, pages_per_batch), store, load_batch, interval
    )


def start_page_archive_load(
    landed_files: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Load pages from a stream of `(file_name, body)` rows, such as a growing archive table."""

    def load_batch(draft: Draft, pages_df: DataFrame) -> None:
        stage_pages(draft, repartition_small_scan(pages_df, "file_name"))

    return update_store(filter_page_files(landed_files), store, load_batch, interval)
