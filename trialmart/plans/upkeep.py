"""Maintenance jobs that update a store's tables without a full reload. Each job is a single commit and is idempotent.

The `stage_` functions add one operation to a draft. Operations staged in the same draft share a single write.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from trialmart.ingest.validation import validate_records, is_rejected
from trialmart.maintenance import cleanup, consolidation, merge
from trialmart.maintenance.counts import count_rows_by_table, with_rows_deleted
from trialmart.plans.append import OverwritePolicy, append_records
from trialmart.schemas import BUCKET_COLUMNS, SPONSOR, STORED_SCHEMAS, TRIAL
from trialmart.sources.metrics import content_digest, write_and_measure
from trialmart.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from trialmart.sources.store import Draft, Store, Version
from trialmart.sources.tables import Tables

log = logging.getLogger(__name__)

DELIVERIES = "deliveries"
SKIPPED_RECORDS = "skipped_records"
SPONSOR_SURVIVORS = "sponsor_survivors"


def _begin_draft_on_loaded_store(store: Store) -> Draft:
    """Open a draft, raising if the store has not been loaded so that a mistyped path does not silently succeed."""
    draft = store.draft()
    if not draft.holds("trials"):
        raise LookupError(f"nothing has been loaded into {store.root}")
    return draft


def stage_table_copies(draft: Draft, tables: Tables) -> None:
    """Overwrite the draft's six tables with copies of `tables`."""
    draft.expect_trials(tables.trials.count())
    for name, df in tables.items():
        draft.replace(name, df)


def stage_delivery(
    draft: Draft, records: DataFrame, delivery_id: str | None = None
) -> bool:
    """Stage a delivery as described in `merge_delivery`. Return False if it has already been merged."""
    (validated_df, record_count), digest = write_and_measure(
        records,
        lambda df: materialize_with_metric(validate_records(df), count("*")),
        content_digest(),
    )
    delivery_id = delivery_id or digest
    if (
        existing_delivery := draft.read(DELIVERIES)
        .filter(col("delivery_id") == delivery_id)
        .first()
    ):
        if existing_delivery.digest != digest:
            raise ValueError(
                f"other records have already been merged as {delivery_id!r}"
            )
        log.warning("delivery %s is already merged", delivery_id)
        return False
    draft.expect_trials(record_count)
    append_records(
        draft, validated_df.filter(~is_rejected()), OverwritePolicy.LATER_DELIVERY
    )
    delivery_columns = {"delivery_id": lit(delivery_id), "digest": lit(digest)}
    draft.append(
        SKIPPED_RECORDS,
        validated_df.filter(is_rejected()).withColumns(delivery_columns),
    )
    draft.append(
        DELIVERIES,
        draft.spark.range(0, 1, numPartitions=1).withColumns(delivery_columns),
    )
    return True


def stage_removals(draft: Draft, removals: DataFrame) -> None:
    """Stage deletes of the requested trials, sponsors and conditions, cascading to child and provenance tables."""
    for entity, keys_df in cleanup.resolve_keys_to_delete(
        Tables(draft.read), removals
    ).items():
        for table in filter(None, (entity.table, *entity.children, entity.provenance)):
            draft.remove(table, keys_df)


def import_tables(tables: Tables, store: Store, database: str | None = None) -> Version:
    """Overwrite the entire store with a copy of the six tables.

    If `database` is given, the tables are registered in it and every later commit updates those catalog entries.
    """
    draft = store.draft(empty=True)
    draft.database = database or draft.database
    stage_table_copies(draft, tables)
    return draft.commit()


def register_catalog_tables(store: Store, database: str) -> Version:
    """Register the store's six tables in `database` for this and all later commits, without rewriting data files."""
    draft = _begin_draft_on_loaded_store(store)
    draft.database = database
    return draft.commit()


def merge_delivery(
    records: DataFrame, store: Store, delivery_id: str | None = None
) -> Version:
    """Merge a delivery of parsed studies into the six tables, writing invalid records to `skipped_records`.

    Sites have no natural key, so merging twice would duplicate them. For idempotency, the delivery's digest is
    committed with its rows and an already merged delivery is skipped. `delivery_id` defaults to that digest; set it
    to distinguish deliveries with identical content. Reusing an ID for different records raises `ValueError`.
    """
    draft = store.draft()
    with scratch_scope(store.spark):
        return (
            draft.commit()
            if stage_delivery(draft, records, delivery_id)
            else store.current()
        )


def update_trials(records: DataFrame, store: Store) -> Version:
    """Update each existing trial with its latest valid record, leaving the other five tables unchanged.

    Trials that are not in the store are skipped; use `merge_delivery` to insert them along with their links.
    """
    draft = _begin_draft_on_loaded_store(store)
    valid_df = validate_records(records).filter(~is_rejected())
    upserted_df = merge.upsert_trials(
        draft.matching("trials", valid_df.select("nct_id")), valid_df
    )
    with scratch_scope(store.spark):
        updated_df = materialize(upserted_df.filter(col("merge_action") == "updated"))
        for table in (TRIAL.table, TRIAL.provenance):
            draft.remove(table, updated_df.select("nct_id"))
        draft.append("trials", updated_df)
        return draft.commit()


def apply_removals(removals: DataFrame, store: Store) -> Version:
    """Delete the requested trials, sponsors and conditions, cascading to dependent rows.

    Only files that contain a deleted row are rewritten; all other files and unaffected tables are left unchanged.
    """
    draft = _begin_draft_on_loaded_store(store)
    with scratch_scope(store.spark):
        stage_removals(draft, removals)
        return draft.commit()


def preview_removals(removals: DataFrame, store: Store) -> DataFrame:
    """Dry-run `apply_removals` and return each table's `rows_before`, `rows_after` and `rows_deleted`.

    A single request for a large sponsor or an umbrella trial can cascade to a tenth of a table.
    """
    draft = _begin_draft_on_loaded_store(store)
    tables_before = dict(Tables(draft.read))
    stage_removals(draft, removals)
    return with_rows_deleted(
        count_rows_by_table(rows_before=tables_before, rows_after=Tables(draft.read))
    )


def drop_repeated_sites(store: Store) -> Version:
    """Deduplicate the `locations` table to one row per trial and site."""
    draft = _begin_draft_on_loaded_store(store)
    draft.replace("locations", cleanup.deduplicate_sites(draft.read("locations")))
    return draft.commit()


def consolidate_sponsors(tables: Tables, pairs_df: DataFrame, store: Store) -> Version:
    """Merge the approved sponsor pairs and write `sponsors`, `trial_sponsors` and the `sponsor_survivors` mapping."""
    draft = store.draft()
    with scratch_scope(store.spark):
        survivors_df = materialize(consolidation.choose_survivors(tables, pairs_df))
        for name, df in {
            **consolidation.merge_duplicate_sponsors(tables, survivors_df),
            SPONSOR_SURVIVORS: survivors_df,
        }.items():
            draft.replace(name, df)
        draft.remove(
            SPONSOR.provenance,
            survivors_df.filter("sponsor_id != survivor_id").select("sponsor_id"),
        )
        return draft.commit()


def compact(store: Store) -> Version:
    """Compact the small files left by incremental commits into one file per bucket, rebalancing unbucketed tables."""
    draft = _begin_draft_on_loaded_store(store)
    for name in filter(draft.holds, STORED_SCHEMAS):
        df = draft.read(name)
        draft.replace(name, df if name in BUCKET_COLUMNS else df.hint("rebalance"))
    return draft.commit()
