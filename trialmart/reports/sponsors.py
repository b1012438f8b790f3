"""Reports on lead sponsors: trial counts, completion rates and durations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from trialmart import views
from trialmart.codes import ANALYSIS_START, COMPLETED
from trialmart.functions.ratios import rounded_ratio
from trialmart.reports.inputs import led_trials
from trialmart.sources.tables import Tables

_DAYS_PER_YEAR = 365


def _aggregate_outcomes_by(trials_df: DataFrame, column: str) -> DataFrame:
    outcomes_df = trials_df.groupBy(column).agg(
        count("*").alias("total_trials"), *views.outcome_counts()
    )
    return views.with_completion_rate(outcomes_df)


def class_completion(tables: Tables, since: date = ANALYSIS_START) -> DataFrame:
    """Return the trial count and completion rate by lead sponsor class. A trial counts once per class."""
    known_class_df = led_trials(tables, since).filter(col("sponsor_class").isNotNull())
    trials_df = known_class_df.select(
        "nct_id", "sponsor_class", "overall_status"
    ).distinct()
    return views.in_report_order(
        _aggregate_outcomes_by(trials_df, "sponsor_class"),
        desc("total_trials"),
        "sponsor_class",
    )


def top_sponsors(
    tables: Tables, since: date = ANALYSIS_START, min_trials: int = 20, size: int = 20
) -> DataFrame:
    """Return the top `size` lead sponsors by trial count, requiring `min_trials` for a meaningful completion rate."""
    # Aggregate by ID first so that names are joined to one row per sponsor instead of one per trial.
    outcomes_df = _aggregate_outcomes_by(led_trials(tables, since), "sponsor_id")
    return (
        tables.sponsors.select("sponsor_id", "sponsor_name", "sponsor_class")
        .join(outcomes_df.filter(col("total_trials") >= min_trials), "sponsor_id")
        .drop("sponsor_id")
        .orderBy(desc("total_trials"), "sponsor_name")
        .limit(size)
    )


def class_duration(tables: Tables, since: date = ANALYSIS_START) -> DataFrame:
    """Return the mean duration of completed trials by lead sponsor class. A trial counts once per lead sponsor."""
    total_days = F.sum("duration_days")
    trial_sponsor_count = count("*")
    return (
        led_trials(tables, since)
        .filter(
            views.has_status(COMPLETED)
            & col("duration_days").isNotNull()
            & col("sponsor_class").isNotNull()
        )
        .groupBy("sponsor_class")
        .agg(
            trial_sponsor_count.alias("completed_trial_count"),
            rounded_ratio(total_days, trial_sponsor_count, 0).alias(
                "avg_duration_days"
            ),
            rounded_ratio(total_days, trial_sponsor_count * _DAYS_PER_YEAR, 1).alias(
                "avg_duration_years"
            ),
        )
        .transform(
            views.in_report_order, desc("completed_trial_count"), "sponsor_class"
        )
    )
