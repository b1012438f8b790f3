"""Views and metrics over the six tables, shared by many reports and analyses.

The files enforce no key constraints, so duplicate links count once, and a link counts only if both of
its foreign keys match a record. The link views validate the sponsor or condition key; callers validate
the trial key by joining to the trials they need.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, when, year

from trialmart.codes import (
    ACTIVE_STATUSES,
    COMPLETED,
    LEAD,
    VALID_ENROLLMENT_RANGE,
    TERMINATED,
)
from trialmart.functions.ratios import percentage
from trialmart.operators.joins import lookup_join
from trialmart.sources.tables import Tables


def filter_trials_by_start_date(
    tables: Tables, since: date, before: date | None = None
) -> DataFrame:
    """Return trials starting on or after `since` and, if given, before `before`. Null start dates are excluded."""
    trials = tables.trials.filter(col("start_date") >= since)
    return trials.filter(col("start_date") < before) if before else trials


def join_links_to_trials(
    links: DataFrame, trials: DataFrame, *trial_cols: Column | str
) -> DataFrame:
    """Join links to trials, adding `trial_cols`, then deduplicate. Joining first lets both steps share a shuffle."""
    return links.join(trials.select("nct_id", *trial_cols), "nct_id").distinct()


def sponsor_links(tables: Tables) -> DataFrame:
    """Return the distinct rows of `trial_sponsors` with the sponsor's name and class."""
    return lookup_join(
        tables.trial_sponsors.distinct(), tables.sponsors, ["sponsor_id"]
    )


def get_lead_sponsor_links(tables: Tables) -> DataFrame:
    """Return one row per trial and lead sponsor. Repeated data deliveries can leave a trial with several leads."""
    return sponsor_links(tables).filter(has_role(LEAD)).drop("lead_or_collaborator")


def get_lead_sponsor_classes(tables: Tables) -> DataFrame:
    """Return one row per trial and non-null lead sponsor class, so two leads of the same class count once."""
    classified_sponsors = tables.sponsors.filter(col("sponsor_class").isNotNull())
    lead_links = lookup_join(
        tables.trial_sponsors.filter(has_role(LEAD)),
        classified_sponsors,
        ["sponsor_id"],
    )
    return lead_links.select("nct_id", "sponsor_class").distinct()


def condition_links(tables: Tables) -> DataFrame:
    """Return the distinct rows of `trial_conditions` with the condition's name."""
    return lookup_join(
        tables.trial_conditions.distinct(), tables.conditions, ["condition_id"]
    )


def get_trial_countries(tables: Tables) -> DataFrame:
    """Return one row per trial and non-null site country.

    An umbrella trial can account for a large share of all sites, skewing the data. Deduplicating before
    any join lets map-side partial aggregation reduce that trial's rows ahead of the shuffle.
    """
    valid_locations = tables.locations.filter(
        col("nct_id").isNotNull() & col("country").isNotNull()
    )
    return valid_locations.select("nct_id", "country").distinct()


def start_year() -> Column:
    return year("start_date").alias("start_year")


def has_status(*statuses: str) -> Column:
    return col("overall_status").isin(*statuses)


def has_role(role: str) -> Column:
    return col("lead_or_collaborator") == role


def is_active() -> Column:
    return has_status(*ACTIVE_STATUSES)


def has_positive_duration() -> Column:
    """Return true for trials that end strictly after they start; anything else is a data entry error."""
    return col("completion_date") > col("start_date")


def duration_days() -> Column:
    return datediff("completion_date", "start_date")


def plausible_enrollment(bounds: tuple[int, int] = VALID_ENROLLMENT_RANGE) -> Column:
    """Return the enrollment count if it is within the inclusive bounds, otherwise null."""
    return when(col("enrollment_count").between(*bounds), col("enrollment_count"))


def outcome_counts() -> list[Column]:
    """Return the aggregate expressions for `completed_trials` and `terminated_trials`."""
    return [
        count_if(has_status(COMPLETED)).alias("completed_trials"),
        count_if(has_status(TERMINATED)).alias("terminated_trials"),
    ]


def with_completion_rate(outcomes: DataFrame) -> DataFrame:
    """Add `completion_rate_pct` to `outcome_counts` results: completed as a percentage of completed plus terminated."""
    completed = col("completed_trials")
    return outcomes.withColumn(
        "completion_rate_pct",
        percentage(completed, completed + col("terminated_trials")),
    )


def with_percentage(groups: DataFrame) -> DataFrame:
    """Add a `percentage` column with each group's share of the total `trial_count`."""
    total_count = groups.agg(F.sum("trial_count")).scalar()
    return groups.withColumn("percentage", percentage(col("trial_count"), total_count))


def in_report_order(groups: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a small aggregated report in a single partition, avoiding the sampling and extra shuffle of `orderBy`."""
    return groups.coalesce(1).sortWithinPartitions(*order)
