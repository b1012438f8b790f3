"""Detect events in the study feed that should raise a single alert. Works on streaming and batch DataFrames.

Stateful operators have no map-side aggregation, so a trial with very many records would overload one task.
To avoid this skew, rows are salted before they reach a stateful operator.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    unix_micros,
)

from trialmart import views
from trialmart.codes import STOPPED_STATUSES
from trialmart.functions import fields
from trialmart.functions.text import is_filled
from trialmart.schemas import TRIAL

# The join spreads a trial's downloads over this many salts and replicates each request to all of them. The salt
# is part of the state key, so this value must not change when restarting from an existing checkpoint.
NUM_SALTS = 16

# Deduplication does not replicate rows, so it can use far more salts.
_DEDUP_NUM_SALTS = 1024


def _deduplicate_salted(df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each row, deduplicating per salt and then globally to limit skew."""
    salted_df = df.withColumn("salt", pmod(spark_partition_id(), _DEDUP_NUM_SALTS))
    return salted_df.dropDuplicates().drop("salt").dropDuplicates()


def _deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch without state or a shuffle. Spark does not split hot keys in streaming joins."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def detect_stopped_trials(records: DataFrame, trials: DataFrame) -> DataFrame:
    """Return one row per trial and reported stopped status, for trials that are stored as active."""
    stopped_df = records.filter(
        is_filled(fields.NCT_ID) & col(fields.OVERALL_STATUS).isin(*STOPPED_STATUSES)
    ).select(
        col(fields.NCT_ID).alias("nct_id"),
        col(fields.OVERALL_STATUS).alias("reported_status"),
    )
    active_df = trials.filter(views.is_active()).select(
        "nct_id",
        col("overall_status").alias("stored_status"),
        "phase",
        "enrollment_count",
    )
    # Keep state only for reports that raise an alert. Trial attributes can change, so join them in afterwards.
    return _deduplicate_salted(
        _deduplicate_locally(stopped_df).join(active_df, "nct_id", "left_semi")
    ).join(active_df, "nct_id")


def detect_refetches_after_removal(
    records: DataFrame,
    removals: DataFrame,
    within: timedelta = timedelta(hours=720),
    max_lateness: timedelta | None = None,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return one row per trial removal request and download of that trial at most `within` after the request.

    Either side may arrive first, so by default join state is kept indefinitely. If the feeds are known to lag by
    at most `max_lateness`, passing it sets a watermark so that Spark can evict rows that can no longer match.
    """
    requests_df = removals.filter(
        (col("entity") == TRIAL.kind) & is_filled("entity_key")
    ).select("request_id", "requested_at", "entity_key")
    downloads_df = records.filter(
        is_filled(fields.NCT_ID) & col("fetched_at").isNotNull()
    ).select(
        "record_id",
        "fetched_at",
        col(fields.NCT_ID).alias("nct_id"),
        pmod(F.hash("record_id"), salts).alias("salt"),
    )
    if max_lateness is not None:
        watermark_delay = f"{max_lateness.total_seconds():.0f} seconds"
        requests_df = requests_df.withWatermark("requested_at", watermark_delay)
        downloads_df = downloads_df.withWatermark("fetched_at", watermark_delay)
    salted_requests_df = _deduplicate_salted(requests_df).withColumn(
        "copy", explode(sequence(lit(0), lit(salts - 1)))
    )

    # Interval arithmetic follows daylight saving in the session time zone, so the time range condition, which Spark
    # uses for state eviction, gets a day of slack. The exact check compares microseconds.
    requested_at = col("requested_at")
    delay_micros = unix_micros("fetched_at") - unix_micros(requested_at)
    matched_df = downloads_df.join(
        salted_requests_df,
        [
            col("nct_id") == col("entity_key"),
            col("salt") == col("copy"),
            col("fetched_at").between(
                requested_at, requested_at + lit(within + timedelta(days=1))
            ),
            delay_micros <= within // timedelta(microseconds=1),
        ],
    )
    delay_seconds = call_function("div", delay_micros, lit(1_000_000))
    return matched_df.select(
        "request_id", "record_id", "nct_id", delay_seconds.alias("delay_seconds")
    )
