"""Append validated records to the six tables of a store. Every load path uses this step.

Stored tables are bucketed by their lookup keys, so only the incoming batch is shuffled. New rows are written to new
files. When the `OverwritePolicy` lets an incoming trial or sponsor replace a stored one, the file containing the
stored row is rewritten.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trialmart.concurrency import run_concurrently
from trialmart.functions.ratios import total
from trialmart.ingest import normalize
from trialmart.maintenance.merge import get_max_id
from trialmart.schemas import CONDITION, SPONSOR, TRIAL, Entity
from trialmart.sources.scratch import materialize_with_metric
from trialmart.sources.store import Draft

SiteIdAssigner = Callable[[DataFrame, int], DataFrame]


class OverwritePolicy(Enum):
    """Determines when incoming values overwrite stored ones."""

    # The page with the lowest file name takes precedence, so the result is independent of load order. Record ids
    # include the page's file name, and the provenance tables track the source page of each row.
    EARLIEST_PAGE = auto()
    # Stored trials are left unchanged, but sponsor classes are updated from the incoming batch.
    LATER_DELIVERY = auto()


@dataclass(frozen=True)
class _Appender:
    """The four steps of an append. They update disjoint tables and `marks` entries, so they can run concurrently."""

    draft: Draft
    records: DataFrame
    precedence: OverwritePolicy
    number_sites: SiteIdAssigner

    def trials(self) -> None:
        first_records = self.records.groupBy("nct_id").agg(
            F.min("record_id").alias("record_id")
        )
        existing = self._of_delivered_trials("trials").select(
            "nct_id", lit(True).alias("stored")
        )
        upserts = self._make_room(
            TRIAL, first_records.join(existing, "nct_id", "left"), self.records
        )
        trials_df = normalize.trials(self.records)
        self.draft.append(
            "trials",
            (
                trials_df.join(upserts, "nct_id", "left_semi")
                if self.draft.holds("trials")
                else trials_df
            ),
        )

    def sponsors(self) -> None:
        sponsors_df = self._identify_and_link(
            SPONSOR, normalize.explode_sponsors(self.records)
        )
        incoming = sponsors_df.withColumn("record_id", col("arrival.record_id"))
        self.draft.append("sponsors", self._make_room(SPONSOR, incoming, sponsors_df))

    def conditions(self) -> None:
        conditions_df = self._identify_and_link(
            CONDITION, normalize.explode_conditions(self.records)
        )
        self.draft.append("conditions", conditions_df.filter("stored IS NULL"))

    def sites(self) -> None:
        self.draft.append(
            "locations",
            self.number_sites(self.records, self._last_id("location_id", "locations")),
        )
        self.draft.marks["last_location_id"] += self.records.agg(
            total("site_count")
        ).first()[0]

    def _of_delivered_trials(self, table: str) -> DataFrame:
        return self.draft.matching(table, self.records.select("nct_id"))

    def _last_id(self, column: str, *tables: str) -> int:
        """Return the last assigned id. Imported tables have no high-water mark yet, so they are scanned once."""
        if f"last_{column}" not in self.draft.marks:
            existing_dfs = [
                self.draft.read(table) for table in tables if self.draft.holds(table)
            ]
            self.draft.marks[f"last_{column}"] = (
                get_max_id(column, *existing_dfs) if existing_dfs else 0
            )
        return self.draft.marks[f"last_{column}"]

    def _make_room(
        self, entity: Entity, incoming: DataFrame, keys: DataFrame
    ) -> DataFrame:
        """Return the rows to upsert and delete those they replace. `incoming` needs `record_id` and `stored` columns."""
        use_page_order = self.precedence is OverwritePolicy.EARLIEST_PAGE
        if use_page_order:
            source_pages = self.draft.matching(
                entity.provenance, keys.select(entity.key)
            ).toDF(entity.key, "supplier")
            incoming = incoming.withColumn("file_name", col("record_id.file_name"))
            incoming = incoming.join(source_pages, entity.key, "left")
            overwrite_condition = "file_name < supplier"
        else:
            overwrite_condition = (
                "NOT sponsor_class <=> stored.sponsor_class"
                if entity is SPONSOR
                else "false"
            )
        upserts = incoming.filter(f"stored IS NULL OR {overwrite_condition}")

        if self.draft.holds(entity.table):
            upserts, overwrite_count = materialize_with_metric(upserts, count("stored"))
            if overwrite_count:
                self.draft.remove(
                    entity.table,
                    upserts.filter("stored IS NOT NULL").select(entity.name),
                )
                self.draft.remove(
                    entity.provenance,
                    upserts.filter("stored IS NOT NULL").select(entity.key),
                )
        if use_page_order:
            self.draft.append(entity.provenance, upserts)
        return upserts

    def _identify_and_link(self, entity: Entity, mentions: DataFrame) -> DataFrame:
        """Append new link rows and return the entities as keyed by `normalize.assign_surrogate_keys`."""
        (link_table,) = entity.children
        last_id = self._last_id(entity.key, entity.table, link_table)
        existing = self.draft.matching(entity.table, mentions.select(entity.name))
        keyed_entities = normalize.assign_surrogate_keys(
            mentions, entity, existing, last_id
        )
        self.draft.marks[f"last_{entity.key}"] = max(
            last_id, get_max_id(entity.key, keyed_entities)
        )
        links = normalize.links(mentions, entity, keyed_entities)
        self.draft.append(
            link_table,
            links.join(
                self._of_delivered_trials(link_table), links.columns, "left_anti"
            ),
        )
        return keyed_entities


def append_records(
    draft: Draft,
    records: DataFrame,
    overwrite_policy: OverwritePolicy,
    assign_site_ids: SiteIdAssigner = normalize.locations,
) -> None:
    """Append records to the six tables of a draft. `records` is read several times, so pass a table scan.

    Existing names keep their ids and new names continue the sequence. Links are added only if missing;
    sites are always appended.
    """
    appender = _Appender(draft, records, overwrite_policy, assign_site_ids)
    run_concurrently(
        draft.spark,
        [appender.sponsors, appender.conditions, appender.sites, appender.trials],
    )
