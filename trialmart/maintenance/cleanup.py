"""Take rows out of the tables: on request, or because they are copies."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from trialmart.concurrency import run_concurrently
from trialmart.schemas import ENTITIES, Entity
from trialmart.sources.scratch import materialize_with_metric
from trialmart.sources.tables import Tables

_SITE_KEY_COLUMNS = ("nct_id", "facility_name", "city", "state", "country")


def resolve_keys_to_delete(
    tables: Tables, removals: DataFrame
) -> dict[Entity, DataFrame]:
    """The primary keys of the requested trials, sponsors and conditions, for each of the three that has any.

    A request names an `entity` and its `entity_key`: a trial's id, or a sponsor's or condition's name.
    One that matches no stored row deletes nothing, not even orphans that carry its key.
    """

    def find(entity: Entity) -> tuple[DataFrame, int]:
        requests = removals.filter(col("entity") == entity.kind)
        requested = requests.select(col("entity_key").alias(entity.name)).distinct()
        keys = (
            tables[entity.table]
            .join(requested, entity.name, "left_semi")
            .select(entity.key)
        )
        # Once written, the keys have a known size; if they are few, the large tables are filtered without a shuffle.
        return materialize_with_metric(keys, F.count("*"))

    found = run_concurrently(
        removals.sparkSession, [partial(find, entity) for entity in ENTITIES]
    )
    return {entity: keys for entity, (keys, count) in zip(ENTITIES, found) if count}


def deduplicate_sites(locations: DataFrame) -> DataFrame:
    """One row per trial and site, with its first id, its latest status and its number of `copies`.

    Every repeated delivery of a study appends its sites again; this undoes that.
    """
    sites = locations.groupBy(*_SITE_KEY_COLUMNS).agg(
        F.min("location_id").alias("first_id"),
        max_by("status", "location_id").alias("status"),
        F.count("*").alias("copies"),
    )
    return sites.select(
        col("first_id").alias("location_id"), *_SITE_KEY_COLUMNS, "status", "copies"
    )
