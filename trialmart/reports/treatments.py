"""Reports on studied conditions and intervention types."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from trialmart import views
from trialmart.codes import (
    ANALYSIS_START,
    COMPLETED,
    PHASE3,
    TRACKED_INTERVENTIONS,
    TREND_END,
)
from trialmart.reports.inputs import trial_count, trial_tallies
from trialmart.reports.overview import count_trials_by
from trialmart.sources.tables import Tables

_INTERVENTION_TYPE_COLUMN = "primary_intervention_type"


def top_conditions(
    tables: Tables, since: date = ANALYSIS_START, size: int = 25
) -> DataFrame:
    """Return the top `size` conditions by trial count, with phase 3 and completed counts. Names are not normalized."""
    counts_df = (
        views.join_links_to_trials(
            tables.trial_conditions,
            views.filter_trials_by_start_date(tables, since),
            "phase",
            "overall_status",
        )
        .groupBy("condition_id")
        .agg(
            count("*").alias("trial_count"),
            count_if(col("phase") == PHASE3).alias("phase3_count"),
            count_if(views.has_status(COMPLETED)).alias("completed_count"),
        )
    )
    return (
        tables.conditions.join(counts_df, "condition_id")
        .drop("condition_id")
        .orderBy(desc("trial_count"), "condition_name")
        .limit(size)
    )


def intervention_mix(tables: Tables, since: date = ANALYSIS_START) -> DataFrame:
    """Return trial counts and percentages by primary intervention type.

    Null types are labeled UNKNOWN but are counted separately from the registry's own UNKNOWN code.
    """
    return count_trials_by(tables, since, _INTERVENTION_TYPE_COLUMN).select(
        coalesce(_INTERVENTION_TYPE_COLUMN, lit("UNKNOWN")).alias("intervention_type"),
        "trial_count",
        "percentage",
    )


def intervention_trend(
    tables: Tables, since: date = ANALYSIS_START, before: date = TREND_END
) -> DataFrame:
    """Count trials by start year for each tracked intervention type. The total also includes untracked types."""
    type_counts = [
        trial_count(col(_INTERVENTION_TYPE_COLUMN) == code).alias(
            f"{code.lower()}_trials"
        )
        for code in TRACKED_INTERVENTIONS
    ]
    return (
        trial_tallies(tables, since, before)
        .groupBy("start_year")
        .agg(*type_counts, trial_count().alias("total_trials"))
        .transform(views.in_report_order, "start_year")
    )
