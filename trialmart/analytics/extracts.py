"""Denormalised dashboard extracts and data completeness metrics.

Each child table is aggregated to one row per trial before joining, to avoid double counting from join fan-out.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    sort_array,
    struct,
    when,
)

from trialmart import views
from trialmart.codes import ANALYSIS_START, COLLABORATOR, LEAD
from trialmart.sources.tables import Tables


def build_trial_facts(tables: Tables) -> DataFrame:
    """Return each trial with its lowest-ID lead sponsor and its collaborator, condition and site aggregates.

    The optimizer prunes the aggregates and joins for columns that the caller does not select.
    """
    role = col("lead_or_collaborator")
    sponsor_struct = struct("sponsor_id", "sponsor_name", "sponsor_class")
    sponsor_stats_df = (
        views.sponsor_links(tables)
        .groupBy("nct_id")
        .agg(
            F.min(when(role == LEAD, col("sponsor_id"))).alias("lead_id"),
            F.min(when(role == LEAD, sponsor_struct)).alias("lead"),
            count_if(role == COLLABORATOR).alias("collaborator_count"),
        )
    )
    condition_stats_df = (
        views.condition_links(tables)
        .groupBy("nct_id")
        .agg(
            count("*").alias("condition_count"),
            array_join(sort_array(collect_list("condition_name")), "|").alias(
                "condition_names"
            ),
        )
    )
    site_stats_df = tables.locations.groupBy("nct_id").agg(
        count("*").alias("site_count"), count_distinct("country").alias("country_count")
    )
    return (
        tables.trials.join(sponsor_stats_df, "nct_id", "left")
        .join(condition_stats_df, "nct_id", "left")
        .join(site_stats_df, "nct_id", "left")
        .withColumns(
            {
                "lead_name": col("lead.sponsor_name"),
                "lead_class": col("lead.sponsor_class"),
            }
        )
        .drop("lead")
        .fillna(
            0, ["collaborator_count", "condition_count", "site_count", "country_count"]
        )
    )


def build_wide_trials(tables: Tables) -> DataFrame:
    """Return one row per trial with the columns used for dashboard filters and labels."""
    return build_trial_facts(tables).select(
        "nct_id",
        "overall_status",
        "phase",
        "start_date",
        "lead_name",
        "lead_class",
        "collaborator_count",
        "condition_names",
        "site_count",
        "country_count",
    )


def compute_yearly_coverage(tables: Tables) -> DataFrame:
    """Count trials per start year (including null), and how many have each attribute populated."""
    return (
        build_trial_facts(tables)
        .groupBy(views.start_year())
        .agg(
            count("*").alias("trial_count"),
            count("phase").alias("with_phase"),
            count("enrollment_count").alias("with_enrollment"),
            count("completion_date").alias("with_completion_date"),
            count("lead_id").alias("with_lead"),
            count_if(col("condition_count") > 0).alias("with_condition"),
            count_if(col("site_count") > 0).alias("with_site"),
        )
    )


def build_filter_cube(tables: Tables, since: date = ANALYSIS_START) -> DataFrame:
    """Count distinct trials for every combination of start year, phase and country; `grain` labels the grouping set.

    A trial has one year and one phase but can have several countries, so counts are additive across years
    and phases but not countries. Aggregating separately with and without country avoids a distinct count
    and lets the grouping sets run on pre-aggregated rows.
    """
    trials_df = views.filter_trials_by_start_date(tables, since).withColumn(
        "start_year", views.start_year()
    )
    measures = ("trial_count", "completed_trials", "terminated_trials")

    def get_grain_code(dimension: str, code: str) -> Column:
        return when(grouping(dimension) == 0, code).otherwise("")

    def build_cube(df: DataFrame, *fixed_dims: str) -> DataFrame:
        preaggregated_df = df.groupBy("start_year", "phase", *fixed_dims).agg(
            count("*").alias("trial_count"), *views.outcome_counts()
        )
        grouping_sets = [
            [*dims, *fixed_dims]
            for dims in ([], ["start_year"], ["phase"], ["start_year", "phase"])
        ]
        grain = concat(
            get_grain_code("start_year", "y"),
            get_grain_code("phase", "p"),
            lit("c" if fixed_dims else ""),
        )
        return preaggregated_df.groupingSets(
            grouping_sets, "start_year", "phase", *fixed_dims
        ).agg(
            when(grain == "", "all").otherwise(grain).alias("grain"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )

    country_cube_df = build_cube(
        trials_df.join(views.get_trial_countries(tables), "nct_id", "left"), "country"
    )
    cube_df = country_cube_df.unionByName(
        build_cube(trials_df), allowMissingColumns=True
    )
    return cube_df.select("grain", "start_year", "phase", "country", *measures)
