"""Detect changes between a delivery and the stored trials."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    lower,
    nvl,
    struct,
)

from trialmart.codes import COLLABORATOR, LEAD
from trialmart.operators.joins import lookup_join
from trialmart.operators.rows import last_per_key, union_all
from trialmart.schemas import TRIAL_COLUMNS
from trialmart.sources.scratch import materialize
from trialmart.sources.tables import Tables

_SITE_COLUMNS = ("facility_name", "city", "state", "country")


def _collect_set_attributes(
    sponsors: DataFrame, conditions: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return `(nct_id, item, value)` rows for the four trial attributes that are compared as sets of strings."""
    role = col("lead_or_collaborator")
    site_key = concat_ws("|", *(nvl(column, lit("")) for column in _SITE_COLUMNS))
    attribute_dfs = [
        sponsors.filter(role.isin(LEAD, COLLABORATOR)).select(
            "nct_id", lower(role), "sponsor_name"
        ),
        conditions.select("nct_id", lit("condition"), "condition_name"),
        sites.select("nct_id", lit("site"), site_key),
    ]
    return union_all(df.toDF("nct_id", "item", "value") for df in attribute_dfs)


def _build_comparison_struct(name: str) -> Column:
    old = col("stored")[name].cast("string")
    new = col(name).cast("string")
    return struct(
        lit(name).alias("item"), old.alias("old_value"), new.alias("new_value")
    )


def delivery_changes(tables: Tables, records: DataFrame) -> DataFrame:
    """Diff each stored trial against its latest clean record, returning `nct_id`, `item`, `old_value` and `new_value`.

    `item` is a column of `trials`, or one of the sets `lead`, `collaborator`, `condition` and `site`. A set member
    present on only one side is null on the other. Duplicates and ordering within a set are ignored.
    """
    stored_trials = tables.trials.select(
        "nct_id", struct(*TRIAL_COLUMNS).alias("stored")
    )
    latest_records = materialize(
        last_per_key(records, ["nct_id"], "record_id").join(stored_trials, "nct_id")
    )
    column_comparisons = latest_records.select(
        "nct_id", inline(array(*map(_build_comparison_struct, TRIAL_COLUMNS)))
    )

    def filter_to_delivered_trials(table: str) -> DataFrame:
        return lookup_join(
            tables[table], latest_records.select("nct_id"), ["nct_id"], "left_semi"
        )

    old_attributes = _collect_set_attributes(
        lookup_join(
            filter_to_delivered_trials("trial_sponsors"),
            tables.sponsors,
            ["sponsor_id"],
        ),
        lookup_join(
            filter_to_delivered_trials("trial_conditions"),
            tables.conditions,
            ["condition_id"],
        ),
        filter_to_delivered_trials("locations"),
    )
    new_attributes = _collect_set_attributes(
        latest_records.select("nct_id", inline("sponsors")),
        latest_records.select("nct_id", explode("conditions").alias("condition_name")),
        latest_records.select("nct_id", inline("sites")),
    )
    set_comparisons = (
        union_all(
            [
                old_attributes.withColumn("old_value", col("value")),
                new_attributes.withColumn("new_value", col("value")),
            ]
        )
        .groupBy("nct_id", "item", "value")
        .agg(count("old_value").alias("olds"), count("new_value").alias("news"))
        .selectExpr(
            "nct_id", "item", "if(olds > 0, value, NULL)", "if(news > 0, value, NULL)"
        )
    )
    return column_comparisons.union(set_comparisons).filter(
        "NOT old_value <=> new_value"
    )
