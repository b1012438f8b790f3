"""Maintenance jobs for individual tables in a data folder. Input is never modified; results go to `output`."""

from pyspark.sql import DataFrame, SparkSession

from trialmart.ingest.records import clean_records
from trialmart.maintenance import changes, cleanup, integrity, merge
from trialmart.sources.scratch import resolve_output_folder
from trialmart.sources.store import publish_table
from trialmart.sources.tables import open_tables, read_table


def audit_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, unique name and foreign key violations in the six tables."""
    return integrity.audit(open_tables(spark, data_dir))


def merge_sponsors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    keep_classes: bool = False
) -> DataFrame:
    """Merge the delivered studies' sponsors with the stored ones, write the result and return it with merge actions."""
    records = clean_records(read_table(spark, data_dir, "studies"))
    merged = merge.merge_sponsors(
        open_tables(spark, data_dir).sponsors, records, keep_classes=keep_classes
    )
    return publish_table(merged, resolve_output_folder(spark, output), "sponsors")


def merge_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored conditions plus any new conditions from the delivered studies."""
    records = clean_records(read_table(spark, data_dir, "studies"))
    merged = merge.merge_conditions(open_tables(spark, data_dir).conditions, records)
    return publish_table(merged, resolve_output_folder(spark, output), "conditions")


def upsert_trials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each trial's latest delivered record, write the result and return a per-trial change summary."""
    records = clean_records(read_table(spark, data_dir, "studies"))
    merged = merge.upsert_trials(open_tables(spark, data_dir).trials, records)
    published = publish_table(merged, resolve_output_folder(spark, output), "trials")
    return published.select(
        "nct_id",
        "overall_status",
        "enrollment_count",
        "previous_status",
        "merge_action",
    )


def dedupe_sites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the `locations` table deduplicated to one row per trial and site."""
    deduplicated = cleanup.deduplicate_sites(open_tables(spark, data_dir).locations)
    return publish_table(
        deduplicated, resolve_output_folder(spark, output), "locations"
    )


def delivery_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a change log of the differences between the delivered studies and the stored trials."""
    records = clean_records(read_table(spark, data_dir, "studies"))
    differences = changes.delivery_changes(open_tables(spark, data_dir), records)
    return publish_table(
        differences, resolve_output_folder(spark, output), "delivery_changes"
    )
