"""Merge a delivery of clean records into a stored table and report the outcome for each row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from trialmart.ingest import normalize
from trialmart.operators.rows import last_per_key, union_all
from trialmart.schemas import CONDITION, SPONSOR, TRIAL_COLUMNS


def get_max_id(column: str, *tables: DataFrame) -> int:
    """Return the maximum value of an id column across the tables, or 0 if they are all empty."""
    return (
        union_all(table.select(column) for table in tables)
        .agg(F.max(column))
        .first()[0]
        or 0
    )


def _merge_action(is_inserted: Column, is_updated: Column) -> Column:
    return (
        when(is_inserted, "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
        .alias("merge_action")
    )


def merge_sponsors(
    stored: DataFrame, records: DataFrame, *, keep_classes: bool = False
) -> DataFrame:
    """Return all stored and incoming sponsors with a `merge_action`. Stored names keep their ids.

    An incoming sponsor takes the class of its first occurrence, even if null, unless it is already stored and
    `keep_classes` is set.
    """
    incoming = normalize.assign_surrogate_keys(
        normalize.explode_sponsors(records),
        SPONSOR,
        stored,
        get_max_id(SPONSOR.key, stored),
    )
    is_new = col("stored").isNull()
    stored_class = col("stored.sponsor_class")
    merged_class = when(is_new | lit(not keep_classes), col("sponsor_class")).otherwise(
        stored_class
    )
    merged = incoming.select(
        "sponsor_id",
        "sponsor_name",
        merged_class.alias("sponsor_class"),
        _merge_action(is_new, ~merged_class.eqNullSafe(stored_class)),
    )
    unmatched = stored.join(incoming, "sponsor_name", "left_anti")
    return merged.unionByName(unmatched.withColumn("merge_action", lit("unchanged")))


def merge_conditions(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return all stored and incoming conditions. `is_new` flags inserts, which get ids above the stored maximum."""
    incoming = normalize.assign_surrogate_keys(
        normalize.explode_conditions(records),
        CONDITION,
        stored,
        get_max_id(CONDITION.key, stored),
    )
    new_conditions = incoming.filter(col("stored").isNull()).select(
        *stored.columns, lit(True).alias("is_new")
    )
    return stored.withColumn("is_new", lit(False)).unionByName(new_conditions)


def upsert_trials(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return all stored and incoming trials, with `previous_status` and a `merge_action`.

    A trial's latest record overwrites its entire stored row, including with nulls. Use this to apply
    revisions, which a regular load ignores.
    """

    def as_struct(trials: DataFrame, name: str) -> DataFrame:
        return trials.select("nct_id", struct(*TRIAL_COLUMNS).alias(name))

    latest_records = last_per_key(
        records.select("record_id", *TRIAL_COLUMNS), ["nct_id"], "record_id"
    )
    old, new = col("old"), col("new")
    merged = (
        as_struct(stored, "old")
        .join(as_struct(latest_records, "new"), "nct_id", "full")
        .select(
            coalesce(new, old).alias("trial"),
            old["overall_status"].alias("previous_status"),
            _merge_action(old.isNull(), new.isNotNull() & ~new.eqNullSafe(old)),
        )
    )
    return merged.select("trial.*", "previous_status", "merge_action")
