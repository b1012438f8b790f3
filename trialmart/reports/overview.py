"""Overview reports on trial counts, start years and statuses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from trialmart import views
from trialmart.codes import (
    ANALYSIS_START,
    COMPLETED,
    VALID_ENROLLMENT_RANGE,
    TERMINATED,
    TREND_END,
)
from trialmart.functions.ratios import rounded_ratio
from trialmart.reports.inputs import trial_count, trial_tallies
from trialmart.sources.tables import Tables


def headline_kpis(
    tables: Tables,
    since: date = ANALYSIS_START,
    enrollment_bounds: tuple[int, int] = VALID_ENROLLMENT_RANGE,
) -> DataFrame:
    """Return a single row of KPIs. The enrollment bounds apply only to the mean, not to the counts."""
    return trial_tallies(tables, since, enrollment_bounds=enrollment_bounds).agg(
        trial_count().alias("total_trials"),
        trial_count(views.has_status(COMPLETED)).alias("completed_trials"),
        trial_count(views.is_active()).alias("active_trials"),
        trial_count(views.has_status(TERMINATED)).alias("terminated_trials"),
        rounded_ratio(F.sum("enrolled"), F.sum("sized_trials"), 0).alias(
            "avg_enrollment"
        ),
    )


def starts_by_year_phase(
    tables: Tables, since: date = ANALYSIS_START, before: date = TREND_END
) -> DataFrame:
    """Count trials by start year and phase. Null phases form a separate group."""
    return (
        trial_tallies(tables, since, before)
        .groupBy("start_year", "phase")
        .agg(trial_count().alias("trial_count"))
        .transform(views.in_report_order, "start_year", asc_nulls_last("phase"))
    )


def count_trials_by(tables: Tables, since: date, column: str) -> DataFrame:
    """Return the trial count and percentage for each value of `column`, including null, by descending count."""
    counts_df = (
        trial_tallies(tables, since)
        .groupBy(column)
        .agg(trial_count().alias("trial_count"))
    )
    return views.in_report_order(
        views.with_percentage(counts_df), desc("trial_count"), asc_nulls_last(column)
    )


def status_mix(tables: Tables, since: date = ANALYSIS_START) -> DataFrame:
    """Return trial counts and percentages by overall status."""
    return count_trials_by(tables, since, "overall_status")
