"""Co-occurrence analysis of conditions, countries and treatments within trials."""

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count_distinct,
    lower,
    size,
    transform,
    when,
)

from trialmart import views
from trialmart.codes import ANALYSIS_START, TERMINATED
from trialmart.functions import fields
from trialmart.functions.ratios import total
from trialmart.functions.text import is_filled, strip_white_space
from trialmart.operators.cooccurrence import (
    find_frequent_itemsets,
    generate_pair_occurrences,
)
from trialmart.operators.rows import first_per_key, explode_with_position
from trialmart.sources.scratch import materialize
from trialmart.sources.tables import Tables


def _build_baskets(
    trial_items_df: DataFrame, item_col: str, trials_df: DataFrame
) -> DataFrame:
    return materialize(
        trial_items_df.join(trials_df, "nct_id", "left_semi")
        .select("nct_id", item_col)
        .toDF("basket", "item")
    )


def _count_pairs(baskets_df: DataFrame, min_trials: int) -> DataFrame:
    grouped_pairs = generate_pair_occurrences(baskets_df, min_trials).groupBy(
        "item_a", "item_b", "support_a", "support_b"
    )
    return grouped_pairs.agg(F.sum("copies").alias("shared_trials")).filter(
        col("shared_trials") >= min_trials
    )


def find_condition_pairs(
    tables: Tables, since: date = ANALYSIS_START, min_trials: int = 2
) -> DataFrame:
    """Return condition pairs that share at least `min_trials` trials. Lift above 1 means more often than by chance."""
    baskets_df = _build_baskets(
        views.condition_links(tables),
        "condition_id",
        views.filter_trials_by_start_date(tables, since),
    )
    trial_count = baskets_df.agg(count_distinct("basket")).scalar()
    support_product = col("support_a").cast("double") * col("support_b")
    return _count_pairs(baskets_df, min_trials).select(
        col("item_a").alias("condition_id_a"),
        col("item_b").alias("condition_id_b"),
        "shared_trials",
        col("support_a").alias("trials_a"),
        col("support_b").alias("trials_b"),
        (col("shared_trials").cast("double") * trial_count / support_product).alias(
            "lift"
        ),
    )


def find_country_pairs(tables: Tables, since: date = ANALYSIS_START) -> DataFrame:
    """Return country pairs that share a trial; `overlap` is the Jaccard similarity of their trial sets."""
    baskets_df = _build_baskets(
        views.get_trial_countries(tables),
        "country",
        views.filter_trials_by_start_date(tables, since),
    )
    shared_trials = col("shared_trials")
    return _count_pairs(baskets_df, 1).select(
        col("item_a").alias("country_a"),
        col("item_b").alias("country_b"),
        shared_trials,
        (shared_trials / (col("support_a") + col("support_b") - shared_trials)).alias(
            "overlap"
        ),
    )


def find_frequent_condition_sets(
    tables: Tables,
    min_trials: int = 3,
    min_support: Fraction = Fraction(1, 5000),
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of up to `max_size` conditions that meet both `min_trials` and `min_support`."""
    baskets_df = _build_baskets(
        views.condition_links(tables), "condition_id", tables.trials
    )
    trial_count = baskets_df.select("basket").distinct().count()
    itemsets_df = find_frequent_itemsets(
        baskets_df, max(min_trials, math.ceil(trial_count * min_support)), max_size
    )
    return itemsets_df.select(
        array_join(col("items").cast("array<string>"), ",").alias("condition_ids"),
        size("items").alias("bundle_size"),
        col("count").alias("trial_count"),
    )


def find_treatment_pairs(records_df: DataFrame, min_trials: int = 2) -> DataFrame:
    """Return treatment pairs tested together in at least `min_trials` trials, matched on trimmed, lowercased name.

    The stored tables keep one intervention per trial, so this reads each trial's first raw record.
    """
    interventions_df = records_df.filter(is_filled(fields.NCT_ID)).select(
        "record_id",
        col(fields.NCT_ID).alias("basket"),
        (col(fields.OVERALL_STATUS) == TERMINATED).alias("terminated"),
        col(f"{fields.INTERVENTIONS}.name").alias("names"),
    )
    treatments = array_distinct(
        transform("names", lambda name: lower(strip_white_space(name)))
    )
    exploded_df = explode_with_position(
        first_per_key(interventions_df, ["basket"], "record_id"),
        treatments,
        "basket",
        "terminated",
    )
    baskets_df = materialize(
        exploded_df.filter(is_filled("entry"))
        .drop("position")
        .withColumnRenamed("entry", "item")
    )
    return (
        generate_pair_occurrences(baskets_df, min_trials)
        .groupBy(col("item_a").alias("treatment_a"), col("item_b").alias("treatment_b"))
        .agg(
            F.sum("copies").alias("trial_count"),
            total(when(col("terminated"), col("copies"))).alias("terminated_trials"),
        )
        .filter(col("trial_count") >= min_trials)
    )
