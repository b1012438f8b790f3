"""Recommend facilities that a lead sponsor has not worked with yet.

Sponsors tend to stay in the same countries and choose facilities that are popular there. A facility's score
is the sponsor's affinity for its country times the facility's share of that country's popularity. A
weak prior lets globally popular facilities rank for sponsors with little history (cold start).
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    sequence,
)

from trialmart import views
from trialmart.functions.ratios import total
from trialmart.functions.text import is_filled
from trialmart.models.training import ModelRun
from trialmart.operators.joins import lookup_join, salted_join
from trialmart.operators.ordering import with_row_numbers, with_running_totals_per_key
from trialmart.operators.rows import top_n_per_key, union_all
from trialmart.sources.scratch import materialize, materialize_with_metric
from trialmart.sources.store import Store
from trialmart.sources.tables import Tables

FACILITY_KEY_COLUMNS = ["facility_name", "city", "country"]

# Weight of the prior, expressed as an equivalent number of the sponsor's own site selections.
_PRIOR_PSEUDO_COUNT = 1.0
_RANKS_PER_BLOCK = 16


def _aggregate_facility_usage(tables: Tables, cutoff_date: date) -> DataFrame:
    """Per sponsor and facility, count the `trials` before the cutoff and flag any use on or after it as `later`."""
    sites = tables.locations.filter(
        is_filled("facility_name") & is_filled("city") & is_filled("country")
    )
    dated_trials = tables.trials.filter(col("start_date").isNotNull())
    leads = (
        views.get_lead_sponsor_links(tables)
        .join(dated_trials, "nct_id")
        .select("nct_id", "sponsor_id", "start_date")
    )
    is_holdout = col("start_date") >= cutoff_date
    return (
        salted_join(
            sites.select("nct_id", *FACILITY_KEY_COLUMNS).distinct(), leads, ["nct_id"]
        )
        .groupBy("sponsor_id", *FACILITY_KEY_COLUMNS)
        .agg(count_if(~is_holdout).alias("trials"), bool_or(is_holdout).alias("later"))
    )


def _rank_facilities(history: DataFrame) -> DataFrame:
    """Rank facilities by `popularity` (number of sponsors), both globally and within their country.

    `world_rank` is unique, so later steps use it as a surrogate key for the three facility key columns.
    """
    facility_popularity = history.groupBy(*FACILITY_KEY_COLUMNS).agg(
        count("*").alias("popularity")
    )
    global_ranks = with_row_numbers(
        facility_popularity, [desc("popularity"), *FACILITY_KEY_COLUMNS], "world_rank"
    )
    country_totals = global_ranks.groupBy("country").agg(
        F.sum("popularity").alias("country_popularity")
    )
    country_ranks = with_running_totals_per_key(
        global_ranks, ["country"], ["world_rank"], home_rank=lit(1)
    )
    return materialize(lookup_join(country_ranks, country_totals, ["country"]))


def _shortlist_candidates(
    history: DataFrame,
    facilities: DataFrame,
    scope_cols: list[str],
    rank_col: str,
    top_k: int,
) -> DataFrame:
    """Per sponsor and scope in its history, select enough top-ranked facilities to include the `top_k` best unused ones.

    If the sponsor has used `n` facilities, these are within the first `n + top_k` ranks. The candidate set therefore
    scales with the history rather than the sponsor-facility cross join, without missing a better candidate.
    """

    def rank_to_block(col_name: str) -> Column:
        return floor((col(col_name) - 1) / _RANKS_PER_BLOCK)

    grouped_history = history.groupBy("sponsor_id", *scope_cols)
    required_blocks = grouped_history.agg(
        F.sum("trials").alias("choices"), (count("*") + top_k).alias("depth")
    ).withColumn("block", explode(sequence(lit(0), rank_to_block("depth"))))
    candidates = required_blocks.join(
        facilities.withColumn("block", rank_to_block(rank_col)), [*scope_cols, "block"]
    )
    return candidates.filter(col(rank_col) <= col("depth"))


def _score_candidates(
    usage: DataFrame, facilities: DataFrame, prior: float, top_k: int
) -> DataFrame:
    """Return each sponsor's unused candidate facilities with their `score` and the holdout label `later`."""
    history = usage.filter(col("trials") > 0)
    popularity = col("popularity")
    country_candidates = _shortlist_candidates(
        history, facilities, ["country"], "home_rank", top_k
    ).withColumn(
        "score", popularity * (col("choices") / col("country_popularity") + prior)
    )
    global_candidates = _shortlist_candidates(
        history, facilities, [], "world_rank", top_k
    ).withColumn("score", popularity * prior)
    return (
        union_all(
            [
                country_candidates,
                global_candidates,
                lookup_join(usage, facilities, FACILITY_KEY_COLUMNS),
            ]
        )
        .groupBy("sponsor_id", "world_rank")
        .agg(
            F.max("score").alias("score"),
            total("trials").alias("trials"),
            bool_or("later").alias("later"),
        )
        .filter(col("score").isNotNull() & (col("trials") == 0))
    )


def recommend_facilities(
    tables: Tables, store: Store, cutoff_date: date = date(2022, 1, 1), top_k: int = 10
) -> DataFrame:
    """Recommend `top_k` new facilities to each lead sponsor, based on trials that start before `cutoff_date`.

    Later trials form the holdout set. The number of holdout hits is reported for both the model and a
    baseline that recommends the globally most popular facilities.
    """
    usage, total_popularity = materialize_with_metric(
        _aggregate_facility_usage(tables, cutoff_date), count_if(col("trials") > 0)
    )
    facilities = _rank_facilities(usage.filter(col("trials") > 0))
    candidates = materialize(
        _score_candidates(
            usage, facilities, _PRIOR_PSEUDO_COUNT / max(total_popularity, 1), top_k
        )
    )
    top_candidates = top_n_per_key(
        candidates, ["sponsor_id"], [desc("score"), "world_rank"], top_k, "pick_no"
    )
    baseline = top_n_per_key(
        candidates, ["sponsor_id"], ["world_rank"], top_k, "pick_no"
    )

    run = ModelRun("site_recommendations", store.draft())
    recommendations = run.write(
        lookup_join(top_candidates, facilities, ["world_rank"]).select(
            "sponsor_id", "pick_no", *FACILITY_KEY_COLUMNS, "later"
        )
    )
    return run.commit(
        hits=recommendations.filter("later").count(),
        baseline_hits=baseline.filter("later").count(),
    ).drop("later")
