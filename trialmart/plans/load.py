"""Load page files into a store, either as a full refresh or in resumable batches.

In addition to the six tables, a load maintains `rejects` (quarantined rows), `loaded_pages` (the pages ingested so
far), and `trial_pages` and `sponsor_pages` (row provenance). All are updated in a single commit, so each page is
loaded atomically.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from trialmart.ingest import normalize, statistics, validation
from trialmart.operators.ordering import with_row_numbers
from trialmart.plans.append import OverwritePolicy, append_records
from trialmart.sources.metrics import write_and_measure
from trialmart.sources.pages import read_listed_pages
from trialmart.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from trialmart.sources.store import Draft, Store, Version

log = logging.getLogger(__name__)

REJECTS = "rejects"
LOADED_PAGES = "loaded_pages"
PAGES_PER_COMMIT = 100_000
MAX_BROADCAST_NAMES = 200_000


def _select_file_names(pages: DataFrame, count: int) -> DataFrame:
    file_names = pages.select("file_name")
    return broadcast(file_names) if count <= MAX_BROADCAST_NAMES else file_names


def _filter_unloaded_pages(draft: Draft, pages: DataFrame) -> DataFrame:
    """Return the pages not yet loaded. A large history is pre-filtered by their names to avoid shuffling either side."""
    loaded_pages = draft.read(LOADED_PAGES)
    count = draft.marks.get("files_found", 0)
    if count > MAX_BROADCAST_NAMES:
        incoming_names = _select_file_names(
            *materialize_with_metric(pages.select("file_name"), F.count("*"))
        )
        loaded_pages, count = materialize_with_metric(
            loaded_pages.join(incoming_names, "file_name", "left_semi"), F.count("*")
        )
    return pages.join(_select_file_names(loaded_pages, count), "file_name", "left_anti")


def stage_pages(draft: Draft, pages: DataFrame, *, drop_repeats: bool = False) -> None:
    """Validate the pages and stage their records in a draft, skipping pages that are already loaded."""
    with scratch_scope(draft.spark):
        new_pages = _filter_unloaded_pages(draft, pages)
        metric_exprs = statistics.build_load_metrics()
        validated, *metric_values = write_and_measure(
            validation.validate_pages(new_pages), materialize, *metric_exprs.values()
        )
        batch_metrics = dict(zip(metric_exprs, metric_values, strict=True))
        draft.marks |= {
            name: draft.marks.get(name, 0) + value
            for name, value in batch_metrics.items()
        }
        log.info(
            "%d pages: %d studies loaded, %d skipped; %d loaded in all",
            *metric_values,
            draft.marks["total_loaded"],
        )

        records, assign_site_ids = (
            validation.get_loadable_records(validated),
            normalize.locations_of_pages,
        )
        if drop_repeats:
            records, assign_site_ids = (
                materialize(normalize.deduplicate_trials(records)),
                normalize.locations,
            )
        draft.expect_trials(batch_metrics["total_loaded"])
        append_records(draft, records, OverwritePolicy.EARLIEST_PAGE, assign_site_ids)
        draft.append(REJECTS, validation.get_rejected_rows(validated))
        draft.append(LOADED_PAGES, statistics.count_studies_per_page(validated))
        draft.write()


def full_refresh(
    pages: DataFrame, store: Store, *, drop_repeats: bool = False
) -> Version:
    """Rebuild the store from the pages, resetting all id sequences. The old version stays readable until the commit.

    With `drop_repeats`, a study with a duplicate trial id contributes no sponsors, conditions or sites either.
    """
    draft = store.draft(empty=True)
    stage_pages(draft, pages, drop_repeats=drop_repeats)
    return draft.commit()


def plan_pending_batches(
    listing: DataFrame, store: Store, pages_per_commit: int
) -> list[DataFrame]:
    """Split the listed pages that are not yet loaded into batches, one listing per commit, in file name order."""
    if pages_per_commit < 1:
        raise ValueError("a commit holds at least one page")
    with scratch_scope(store.spark):
        pending = listing.select("file_name").join(
            store.recover().read(LOADED_PAGES), "file_name", "left_anti"
        )
        name_ranges = (
            with_row_numbers(materialize(pending), ["file_name"], "number")
            .groupBy(expr(f"(number - 1) div {pages_per_commit:d}").alias("group_no"))
            .agg(F.min("file_name"), F.max("file_name"))
            .collect()
        )
    return [
        listing.filter(col("file_name").between(first, last))
        for _, first, last in sorted(name_ranges)
    ]


def resume(
    listing: DataFrame, store: Store, pages_per_commit: int = PAGES_PER_COMMIT
) -> Version:
    """Incrementally load the listed pages (see `list_pages`) missing from the store, committing after each batch.

    Rerunning after an interruption produces the same tables as an uninterrupted load, including ids. Once all
    pages are loaded, this is a no-op.
    """
    for batch in plan_pending_batches(listing, store, pages_per_commit):
        draft = store.draft()
        stage_pages(draft, read_listed_pages(batch))
        draft.commit()
    return store.current()
