"""Entry points that run each analysis with default parameters on the tables in a data folder or store."""

from pyspark.sql import DataFrame, SparkSession

from trialmart.analytics import (
    combinations,
    extracts,
    names,
    sites,
    sponsors,
    timelines,
    trials,
)
from trialmart.sources.scratch import resolve_output_folder
from trialmart.sources.store import publish_table
from trialmart.sources.tables import open_tables, read_table


def trial_wide_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Denormalise the six tables to one row per trial and write the result as a dashboard data source."""
    wide_df = extracts.build_wide_trials(open_tables(spark, data_dir))
    return publish_table(
        wide_df, resolve_output_folder(spark, output), "trial_wide_extract"
    )


def overview_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write distinct trial counts for every combination of the year, phase and country filters."""
    cube_df = extracts.build_filter_cube(open_tables(spark, data_dir))
    return publish_table(cube_df, resolve_output_folder(spark, output), "overview_cube")


def approx_country_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sketches per country and year, and use them to estimate distinct trial and facility counts."""
    sketches_df = sites.reach_sketches(open_tables(spark, data_dir))
    return sites.estimate_distinct_counts(
        publish_table(
            sketches_df, resolve_output_folder(spark, output), "reach_sketches"
        )
    )


def intervention_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find treatment pairs that are tested together, using the full intervention lists of the raw studies."""
    return combinations.find_treatment_pairs(read_table(spark, data_dir, "studies"))


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data completeness metrics for each start year."""
    return extracts.compute_yearly_coverage(open_tables(spark, data_dir))


def sponsor_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sponsor names that likely refer to the same organisation."""
    return names.find_similar_sponsor_names(open_tables(spark, data_dir))


def condition_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group conditions that differ only in case, punctuation or word order, and count each group's trials."""
    return names.group_condition_variants(open_tables(spark, data_dir))


def condition_acronyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely full condition name for each acronym."""
    return names.find_acronym_expansions(open_tables(spark, data_dir))


def sponsor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sponsor's trials, enrollment, active years and portfolio breadth."""
    return sponsors.summarize_portfolios(open_tables(spark, data_dir))


def condition_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sponsors and the sponsor concentration for each condition."""
    return sponsors.condition_leaders(open_tables(spark, data_dir))


def phase_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when sponsors advanced treatments from a completed phase 2 trial to phase 3."""
    return sponsors.compute_phase_progression(open_tables(spark, data_dir))


def results_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of completed trials with posted results, by sponsor class and year."""
    return sponsors.compute_results_reporting_rates(open_tables(spark, data_dir))


def condition_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend in yearly trial starts for each condition."""
    return timelines.compute_condition_growth(open_tables(spark, data_dir))


def running_trials_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ongoing trials per country and month from 2010 to 2025."""
    return timelines.compute_monthly_activity(open_tables(spark, data_dir))


def competing_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each active trial, count the other trials that compete for the same patients."""
    return timelines.count_overlapping_trials(open_tables(spark, data_dir))


def completion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of trial duration for each phase, including ongoing trials."""
    return timelines.estimate_survival_by_phase(open_tables(spark, data_dir))


def condition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find condition pairs that are studied together and compute their lift."""
    return combinations.find_condition_pairs(open_tables(spark, data_dir))


def country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country pairs that host the same trials."""
    return combinations.find_country_pairs(open_tables(spark, data_dir))


def condition_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of conditions that frequently co-occur in trials."""
    return combinations.find_frequent_condition_sets(open_tables(spark, data_dir))


def top_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten facilities by trial count in each country."""
    return sites.top_facilities(open_tables(spark, data_dir))


def approx_enrollment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other quantiles of enrollment per phase and start year."""
    return trials.estimate_enrollment_quantiles(open_tables(spark, data_dir))


def stop_reason_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams in trial stop reasons."""
    return trials.find_top_stop_reason_bigrams(open_tables(spark, data_dir))
