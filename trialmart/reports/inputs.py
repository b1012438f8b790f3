"""The three intermediate datasets that most reports are built on.

For a single report they are lazy views that the optimizer prunes to what the report needs. Spark does not reuse
results across actions, so a job that exports many reports wraps its tables in `SharedTables`. Each dataset is then
materialized by the first report that requests it, and all reports read it from scratch space.
"""

from collections.abc import Hashable
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from trialmart import views
from trialmart.codes import LEAD, VALID_ENROLLMENT_RANGE, TREND_END
from trialmart.functions.ratios import total
from trialmart.operators.joins import lookup_join
from trialmart.operators.rows import explode_with_position
from trialmart.sources.scratch import materialize
from trialmart.sources.tables import Tables

# The country whose states are shown on the dashboard map.
MAPPED_COUNTRY = "United States"

# One-based positions in a site's [country, state] array.
_COUNTRY_LEVEL, _STATE_LEVEL = 1, 2


class SharedTables(Tables):
    """The six tables plus a cache for concurrent reports. A failed dataset affects only the reports that use it."""

    def __init__(self, tables: Tables):
        super().__init__(tables.__getitem__)
        self._locks: dict[Hashable, Lock] = {}
        self._written: dict[Hashable, DataFrame] = {}

    def written_once(self, key: Hashable, rows: DataFrame) -> DataFrame:
        with self._locks.setdefault(key, Lock()):
            if key not in self._written:
                self._written[key] = materialize(rows)
            return self._written[key]


def _get_shared_or_original(
    tables: Tables, key: Hashable, rows: DataFrame, *sum_columns: str
) -> DataFrame:
    """Return `rows`, or for `SharedTables` a materialized copy with any `sum_columns` summed by the other columns."""
    if not isinstance(tables, SharedTables):
        return rows
    if sum_columns:
        rows = rows.groupBy(*rows.drop(*sum_columns).columns).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )
    return tables.written_once(key, rows)


def trial_tallies(
    tables: Tables,
    since: date,
    before: date | None = None,
    enrollment_bounds: tuple[int, int] = VALID_ENROLLMENT_RANGE,
) -> DataFrame:
    """Return partial `trials` counts by `start_year`, status, phase and intervention. Sum them with `trial_count`.

    `sized_trials` counts trials with an enrollment within the bounds, and `enrolled` is the sum of those enrollments.
    """
    enrollment = views.plausible_enrollment(enrollment_bounds)
    measures = {
        "trials": lit(1),
        "sized_trials": enrollment.isNotNull().cast("int"),
        "enrolled": enrollment,
    }
    trials_df = views.filter_trials_by_start_date(tables, since).withColumns(measures)
    # Reports without an end date ignore the flag, so they can share the counts of the default trend reports.
    end_date = before or TREND_END
    before_end = (col("start_date") < end_date).alias("before_end")
    projected_df = trials_df.select(
        views.start_year(),
        before_end,
        "overall_status",
        "phase",
        "primary_intervention_type",
        *measures
    )
    counts_df = _get_shared_or_original(
        tables,
        ("trial_tallies", since, end_date, *enrollment_bounds),
        projected_df,
        *measures
    )
    return counts_df.filter("before_end") if before else counts_df


def trial_count(condition: Column | None = None) -> Column:
    """Return an aggregate over `trial_tallies` that counts all trials, or only those matching `condition`."""
    return total("trials" if condition is None else when(condition, col("trials")))


def led_trials(tables: Tables, since: date) -> DataFrame:
    """Return one row per trial and stored lead sponsor, with `sponsor_class`, `overall_status` and nullable `duration_days`."""
    lead_links_df = tables.trial_sponsors.filter(views.has_role(LEAD)).select(
        "nct_id", "sponsor_id"
    )
    lead_sponsors_df = lookup_join(
        lead_links_df,
        tables.sponsors.select("sponsor_id", "sponsor_class"),
        ["sponsor_id"],
    )
    duration = when(views.has_positive_duration(), views.duration_days()).alias(
        "duration_days"
    )
    joined_df = views.join_links_to_trials(
        lead_sponsors_df,
        views.filter_trials_by_start_date(tables, since),
        "overall_status",
        duration,
    )
    return _get_shared_or_original(tables, ("led_trials", since), joined_df)


def _has_state_of(country: str) -> Column:
    return (col("country") == country) & col("state").isNotNull()


def _count_sites_by_level(
    tables: SharedTables, since: date, country: str, level: int
) -> DataFrame:
    """Count sites per `area` at `level` for each trial starting on or after `since`. Both levels share one scan and join."""
    areas = when(_has_state_of(country), array("country", "state")).otherwise(
        array("country")
    )
    sites_df = explode_with_position(tables.locations, areas, "nct_id").toDF(
        "nct_id", "level", "area"
    )
    counts_df = sites_df.groupBy(*sites_df.columns).count()
    trial_levels_df = views.filter_trials_by_start_date(tables, since).withColumn(
        "level", explode(lit([_COUNTRY_LEVEL, _STATE_LEVEL]))
    )
    # Sorting by level lets readers skip the other level's Parquet pages. A sort-merge join on level already has this order.
    filtered_df = counts_df.join(trial_levels_df, ["level", "nct_id"], "left_semi")
    shared_df = _get_shared_or_original(
        tables,
        ("site_tallies", since, country),
        filtered_df.sortWithinPartitions("level"),
    )
    return shared_df.filter(col("level") == level).drop("level")


def count_sites_by_trial_country(tables: Tables, since: date) -> DataFrame:
    """Count sites per trial and country, including null. This reduces skew from umbrella trials before any join.

    Covers all trials starting on or after `since` and possibly others; use `filter_to_started_trials` to drop those.
    """
    if isinstance(tables, SharedTables):
        return _count_sites_by_level(
            tables, since, MAPPED_COUNTRY, _COUNTRY_LEVEL
        ).withColumnRenamed("area", "country")
    return tables.locations.groupBy("nct_id", "country").count()


def count_sites_by_trial_state(tables: Tables, since: date, country: str) -> DataFrame:
    """Count sites per trial and non-null state in `country`. See `count_sites_by_trial_country` for the trials covered."""
    if isinstance(tables, SharedTables):
        return _count_sites_by_level(
            tables, since, country, _STATE_LEVEL
        ).withColumnRenamed("area", "state")
    return (
        tables.locations.filter(_has_state_of(country))
        .groupBy("nct_id", "state")
        .count()
    )


def filter_to_started_trials(
    tables: Tables, since: date, site_counts_df: DataFrame
) -> DataFrame:
    """Filter site counts to stored trials starting on or after `since`. Shared counts are already filtered."""
    if isinstance(tables, SharedTables):
        return site_counts_df
    return site_counts_df.join(
        views.filter_trials_by_start_date(tables, since), "nct_id", "left_semi"
    )
