"""Analyze duplicate study records and sponsor mentions, for which the load keeps only the first values.

All functions take clean records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from trialmart.codes import LEAD
from trialmart.ingest.normalize import explode_conditions, explode_sponsors
from trialmart.operators.runs import number_runs


def summarize_duplicates(records: DataFrame) -> DataFrame:
    """For each trial with multiple records, return its first and last status and what the later records add."""
    trial_stats = records.groupBy("nct_id").agg(
        count("*").alias("record_count"),
        F.min("record_id").alias("first_record"),
        min_by("overall_status", "record_id").alias("first_status"),
        max_by("overall_status", "record_id").alias("last_status"),
        (F.sum("site_count") - min_by("site_count", "record_id")).alias("extra_sites"),
    )
    lead_counts = (
        explode_sponsors(records)
        .filter(col("lead_or_collaborator") == LEAD)
        .groupBy("nct_id")
        .agg(count_distinct("sponsor_name").alias("lead_count"))
    )
    # Pre-aggregate conditions by the record they first appear in, so that only one row per trial is joined.
    condition_counts = (
        explode_conditions(records)
        .groupBy("nct_id", "condition_name")
        .agg(F.min("record_id").alias("brought_by"))
        .groupBy("nct_id", "brought_by")
        .count()
        .groupBy("nct_id")
        .agg(
            F.sum("count").alias("condition_count"),
            F.min("brought_by").alias("earliest_record"),
            min_by("count", "brought_by").alias("earliest_count"),
        )
    )
    first_record_count = when(
        col("earliest_record") == col("first_record"), col("earliest_count")
    ).otherwise(0)
    return (
        trial_stats.filter(col("record_count") > 1)
        .join(lead_counts, "nct_id", "left")
        .join(condition_counts, "nct_id", "left")
        .select(
            "nct_id",
            "record_count",
            "first_status",
            "last_status",
            coalesce("lead_count", lit(0)).alias("lead_count"),
            coalesce(col("condition_count") - first_record_count, lit(0)).alias(
                "extra_conditions"
            ),
            "extra_sites",
        )
    )


def find_sponsor_class_conflicts(records: DataFrame) -> DataFrame:
    """Return sponsors with multiple classes (counting null), with their first and most frequent non-null class."""
    class_counts = (
        explode_sponsors(records)
        .groupBy("sponsor_name", "sponsor_class")
        .agg(
            count("*").alias("mentions"),
            F.min(struct("record_id", "position")).alias("arrival"),
        )
    )
    sort_key = struct((-col("mentions")).alias("negated"), "sponsor_class")
    sponsor_stats = class_counts.groupBy("sponsor_name").agg(
        count("*").alias("class_count"),
        F.sum("mentions").alias("all_mentions"),
        min_by("sponsor_class", "arrival").alias("first_class"),
        F.min(when(col("sponsor_class").isNotNull(), sort_key)).alias("majority"),
    )
    return sponsor_stats.filter(col("class_count") > 1).select(
        "sponsor_name",
        col("all_mentions").alias("mentions"),
        "first_class",
        col("majority.sponsor_class").alias("majority_class"),
        (-col("majority.negated")).alias("majority_mentions"),
    )


def build_status_history(records: DataFrame) -> DataFrame:
    """Build each trial's status history as contiguous validity periods (SCD Type 2). The last is open-ended.

    Records are ordered by `fetched_at` and then arrival, so late-arriving data is placed correctly. Records
    with a null `fetched_at` are dropped. A status that recurs later starts a new period.
    """
    observations = records.filter(col("fetched_at").isNotNull()).select(
        "nct_id", "fetched_at", "record_id", "overall_status"
    )
    numbered = number_runs(
        observations, "nct_id", ["fetched_at", "record_id"], "overall_status", "run"
    )

    # Emit each observation for its own period and as an end bound for the previous one, to avoid a self-join.
    exploded = numbered.select(
        "*", explode(array("run", col("run") - 1)).alias("version_no")
    )
    is_in_period = col("run") == col("version_no")
    return (
        exploded.filter(col("version_no") >= 1)
        .groupBy("nct_id", col("version_no").cast("int").alias("version_no"))
        .agg(
            F.max(when(is_in_period, col("overall_status"))).alias("overall_status"),
            F.min(when(is_in_period, col("fetched_at"))).alias("valid_from"),
            F.min(when(~is_in_period, col("fetched_at"))).alias("valid_to"),
            count_if(is_in_period).alias("record_count"),
        )
    )
