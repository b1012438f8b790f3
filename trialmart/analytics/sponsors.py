"""Sponsor analytics: portfolios, rankings by condition, phase progression and results reporting."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    last,
    struct,
    when,
    year,
)

from trialmart import views
from trialmart.codes import (
    ANALYSIS_START,
    COLLABORATOR,
    COMPLETED,
    LEAD,
    PHASE2,
    PHASE3,
)
from trialmart.functions.ratios import percentage
from trialmart.functions.text import is_filled
from trialmart.operators.joins import lookup_join, salted_join
from trialmart.operators.rows import top_n_per_key, union_all
from trialmart.sources.scratch import materialize
from trialmart.sources.tables import Tables


def _get_lead_sponsors_since(tables: Tables, since: date) -> DataFrame:
    lead_links = views.get_lead_sponsor_links(tables).select("nct_id", "sponsor_id")
    return lead_links.join(
        views.filter_trials_by_start_date(tables, since), "nct_id", "left_semi"
    )


def summarize_portfolios(tables: Tables, since: date = ANALYSIS_START) -> DataFrame:
    """Return each sponsor's trial counts as lead and as collaborator.

    Total enrollment, start date range, and distinct condition and country counts cover only the trials it led.
    """
    trial_cols = ["start_date", views.plausible_enrollment().alias("enrollment")]
    links = materialize(
        views.join_links_to_trials(
            tables.trial_sponsors,
            views.filter_trials_by_start_date(tables, since),
            *trial_cols
        )
    )
    is_lead = views.has_role(LEAD)
    # Union conditions and countries so that one join to lead sponsors and one aggregation produce all metrics.
    condition_links = lookup_join(
        tables.trial_conditions, tables.conditions, ["condition_id"], "left_semi"
    )
    trial_dimensions = union_all([condition_links, views.get_trial_countries(tables)])
    sponsor_dimensions = salted_join(
        links.filter(is_lead).select("nct_id", "sponsor_id"),
        trial_dimensions,
        ["nct_id"],
    ).drop("nct_id")
    metrics = (
        union_all([links, sponsor_dimensions.distinct()])
        .groupBy("sponsor_id")
        .agg(
            count_if(is_lead).alias("led_trials"),
            count_if(views.has_role(COLLABORATOR)).alias("joined_trials"),
            F.sum(when(is_lead, col("enrollment"))).alias("total_enrollment"),
            F.min(when(is_lead, col("start_date"))).alias("first_start"),
            F.max(when(is_lead, col("start_date"))).alias("last_start"),
            count("condition_id").alias("condition_count"),
            count("country").alias("country_count"),
        )
    )
    return (
        tables.sponsors.select("sponsor_id", "sponsor_name")
        .join(metrics, "sponsor_id", "left")
        .fillna(
            0,
            [
                "led_trials",
                "joined_trials",
                "total_enrollment",
                "condition_count",
                "country_count",
            ],
        )
    )


def condition_leaders(
    tables: Tables, since: date = ANALYSIS_START, top_n: int = 3
) -> DataFrame:
    """Return each condition's `top_n` lead sponsors by trial count, with their shares and its concentration.

    Concentration is the Herfindahl-Hirschman index: the sum of the squared shares of all the condition's
    lead sponsors, where 1 is a monopoly.
    """
    condition_links = views.condition_links(tables).select("nct_id", "condition_id")
    counts = (
        salted_join(
            _get_lead_sponsors_since(tables, since), condition_links, ["nct_id"]
        )
        .groupBy("condition_id", "sponsor_id")
        .agg(count("*").alias("trial_count"))
    )
    condition_totals = counts.groupBy("condition_id").agg(
        F.sum("trial_count").alias("field_size"),
        F.sum(F.pow("trial_count", 2)).alias("squares"),
    )
    top_sponsors = top_n_per_key(
        counts,
        ["condition_id"],
        [desc("trial_count"), "sponsor_id"],
        top_n,
        "sponsor_rank",
    )
    return top_sponsors.join(condition_totals, "condition_id").select(
        "condition_id",
        "sponsor_rank",
        "sponsor_id",
        "trial_count",
        (col("trial_count") / col("field_size")).alias("share"),
        (col("squares") / F.pow("field_size", 2)).alias("concentration"),
    )


def compute_phase_progression(tables: Tables) -> DataFrame:
    """Match each completed phase 2 trial to its lead sponsor's next phase 3 trial of the same intervention, if any.

    This is a forward as-of join. Completions and starts are aggregated to one row per day, so each window
    partition is bounded by the date range regardless of how many trials a sponsor and intervention have.
    """
    program_key = ["sponsor_id", "primary_intervention_name"]
    is_phase3 = col("phase") == PHASE3
    event_date = when(is_phase3, col("start_date")).when(
        views.has_status(COMPLETED), col("completion_date")
    )
    events = (
        tables.trials.filter(
            col("phase").isin(PHASE2, PHASE3) & is_filled("primary_intervention_name")
        )
        .join(views.get_lead_sponsor_links(tables), "nct_id")
        .select("nct_id", "phase", *program_key, event_date.alias("day"))
        .filter(col("day").isNotNull())
    )

    daily_events = events.groupBy(*program_key, "day").agg(
        F.min(when(is_phase3, struct("day", "nct_id"))).alias("start")
    )
    lookahead_window = (
        Window.partitionBy(*program_key)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_starts = daily_events.select(
        *program_key,
        "day",
        last("start", ignorenulls=True).over(lookahead_window).alias("next")
    )
    return lookup_join(
        events.filter(~is_phase3), next_starts, [*program_key, "day"]
    ).select(
        "nct_id",
        "sponsor_id",
        col("next.nct_id").alias("next_nct_id"),
        datediff("next.day", "day").alias("gap_days"),
    )


def compute_results_reporting_rates(
    tables: Tables, since: date = ANALYSIS_START
) -> DataFrame:
    """Return the percentage of completed trials with results, by lead sponsor class and primary completion year."""
    completed_trials = (
        views.filter_trials_by_start_date(tables, since)
        .withColumn(
            "end_year", year(coalesce("primary_completion_date", "completion_date"))
        )
        .filter(views.has_status(COMPLETED) & col("end_year").isNotNull())
    )
    return (
        views.get_lead_sponsor_classes(tables)
        .join(completed_trials, "nct_id")
        .groupBy("sponsor_class", "end_year")
        .agg(
            count("*").alias("completed_trials"),
            count_if("has_results").alias("with_results"),
        )
        .withColumn(
            "reporting_pct", percentage(col("with_results"), col("completed_trials"))
        )
    )
