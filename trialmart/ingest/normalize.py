"""Build the six normalized tables from clean records.

When a trial has duplicate records, the first supplies the trial row, while every record contributes
its sponsors, conditions and sites. Surrogate keys are assigned sequentially in order of first arrival,
so they are deterministic regardless of how the input is partitioned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, struct

from trialmart.operators.joins import lookup_join
from trialmart.operators.ordering import (
    explode_with_row_numbers,
    with_row_numbers,
    with_running_total,
)
from trialmart.operators.rows import first_per_key, explode_with_position
from trialmart.schemas import CONDITION, PRIMARY_KEYS, SPONSOR, TRIAL_COLUMNS, Entity
from trialmart.sources.scratch import materialize_with_metric

# Each page adds about 50 bytes to the broadcast. `load.resume` commits far fewer pages per batch.
MAX_BROADCAST_PAGES = 2_000_000


def trials(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per trial, taking all trial columns and any `extra_columns` from its first record."""
    trial_rows = records.select("record_id", *TRIAL_COLUMNS, *extra_columns)
    return first_per_key(trial_rows, ["nct_id"], "record_id").drop("record_id")


def deduplicate_trials(records: DataFrame) -> DataFrame:
    """Keep only the first record of each trial, for loads in which duplicates must not add links or sites."""
    return first_per_key(records, ["nct_id"], "record_id")


def explode_sponsors(records: DataFrame) -> DataFrame:
    """Return one row per named sponsor of each record, with its class and role. The lead is first by `position`."""
    mentions = explode_with_position(records, "sponsors", "record_id", "nct_id")
    return mentions.select("record_id", "position", "nct_id", "entry.*")


def explode_conditions(records: DataFrame) -> DataFrame:
    """Return one row per non-empty condition of each record, verbatim."""
    mentions = explode_with_position(records, "conditions", "record_id", "nct_id")
    return mentions.select(
        "record_id", "position", "nct_id", col("entry").alias("condition_name")
    )


def explode_sites(records: DataFrame) -> DataFrame:
    """Return one row per site of each record, including sites whose fields are all null."""
    mentions = explode_with_position(records, "sites", "record_id", "nct_id")
    return mentions.select("record_id", "position", "nct_id", "entry.*")


def get_first_mentions(mentions: DataFrame, entity: Entity) -> DataFrame:
    """Return the first mention of each name, with its sort key in the `arrival` struct.

    A sponsor therefore keeps the class it was first reported with, even if that is null.
    """
    with_arrival = mentions.withColumn("arrival", struct("record_id", "position"))
    attributes = with_arrival.drop(
        "record_id", "position", "nct_id", "lead_or_collaborator"
    )
    return first_per_key(attributes, [entity.name], "arrival")


def assign_surrogate_keys(
    mentions: DataFrame, entity: Entity, existing: DataFrame, last_id: int
) -> DataFrame:
    """Assign each name a surrogate key: its existing key, or the next after `last_id` in order of first mention.

    Returns the first mentions with the key column and `stored`, a struct of the name's existing row or null.
    """
    existing_rows = existing.select(
        entity.name, struct(*existing.columns).alias("stored")
    )
    joined = get_first_mentions(mentions, entity).join(
        existing_rows, entity.name, "left"
    )
    numbered = with_row_numbers(
        joined, [col("stored").isNotNull(), "arrival"], "new_no"
    )
    surrogate_key = coalesce(col("stored")[entity.key], col("new_no") + last_id)
    return numbered.select(surrogate_key.alias(entity.key), *joined.columns)


def sponsors(records: DataFrame) -> DataFrame:
    """Return one row per cleaned sponsor name, with the class from its first mention."""
    numbered = with_row_numbers(
        get_first_mentions(explode_sponsors(records), SPONSOR),
        ["arrival"],
        "sponsor_id",
    )
    return numbered.select("sponsor_id", "sponsor_name", "sponsor_class")


def conditions(records: DataFrame) -> DataFrame:
    """Return one row per distinct condition string. Spelling variants of the same disease are not merged."""
    numbered = with_row_numbers(
        get_first_mentions(explode_conditions(records), CONDITION),
        ["arrival"],
        "condition_id",
    )
    return numbered.select("condition_id", "condition_name")


def links(mentions: DataFrame, entity: Entity, key_lookup: DataFrame) -> DataFrame:
    """Return the distinct rows of the entity's link table. `key_lookup` maps each name to its surrogate key."""
    (link_table,) = entity.children
    joined = lookup_join(
        mentions, key_lookup.select(entity.name, entity.key), [entity.name]
    )
    return joined.select(*PRIMARY_KEYS[link_table]).distinct()


def trial_sponsors(records: DataFrame) -> DataFrame:
    """Return the distinct (trial, sponsor, role) links. A sponsor may have both roles in the same trial."""
    return links(explode_sponsors(records), SPONSOR, sponsors(records))


def trial_conditions(records: DataFrame) -> DataFrame:
    """Return the distinct (trial, condition) links."""
    return links(explode_conditions(records), CONDITION, conditions(records))


def locations(records: DataFrame, last_id: int = 0) -> DataFrame:
    """Return every site of every record, without deduplication, with ids following `last_id` in arrival order."""
    site_arrays = records.select("record_id", "nct_id", "sites", "site_count")
    sites = explode_with_row_numbers(
        site_arrays, "record_id", "sites", "site_count", "site_no"
    )
    return sites.select(
        (col("site_no") + last_id).alias("location_id"), "nct_id", "entry.*"
    )


def locations_of_pages(records: DataFrame, last_id: int = 0) -> DataFrame:
    """Build the same rows as `locations`, using `sites_before` from `validation.validate_pages`.

    `records` must contain all loadable records of its pages. Each page then needs only one id offset.
    The offsets are broadcast to avoid shuffling the sites, unless there are too many pages.
    """
    site_counts = records.groupBy("file_name").agg(F.sum("site_count").alias("size"))
    pages, page_count = materialize_with_metric(site_counts, count("*"))
    offsets = with_running_total(pages, ["file_name"], "size", "so_far").selectExpr(
        "file_name", f"so_far - size + {last_id:d} AS shift"
    )
    with_offsets = records.join(
        broadcast(offsets) if page_count <= MAX_BROADCAST_PAGES else offsets,
        "file_name",
    )
    sites = explode_with_position(
        with_offsets, "sites", "nct_id", expr("shift + sites_before AS offset")
    )
    return sites.selectExpr("offset + position AS location_id", "nct_id", "entry.*")
