"""Reports on the geographic distribution of trials."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, when

from trialmart import views
from trialmart.codes import ANALYSIS_START
from trialmart.functions.ratios import rounded_ratio
from trialmart.reports.inputs import (
    MAPPED_COUNTRY,
    count_sites_by_trial_country,
    led_trials,
    filter_to_started_trials,
    count_sites_by_trial_state,
)
from trialmart.sources.tables import Tables


def _aggregate_sites_by(
    tables: Tables, since: date, site_counts_df: DataFrame, area_column: str
) -> DataFrame:
    # Pre-aggregating per trial reduces skew from umbrella trials before the join and avoids a distinct count.
    return (
        filter_to_started_trials(
            tables, since, site_counts_df.filter(col(area_column).isNotNull())
        )
        .groupBy(area_column)
        .agg(count("*").alias("trial_count"), F.sum("count").alias("site_count"))
        .transform(views.in_report_order, desc("trial_count"), area_column)
    )


def sites_by_country(tables: Tables, since: date = ANALYSIS_START) -> DataFrame:
    """Count distinct trials and total site rows per country."""
    return _aggregate_sites_by(
        tables, since, count_sites_by_trial_country(tables, since), "country"
    )


def sites_by_state(
    tables: Tables, since: date = ANALYSIS_START, country: str = MAPPED_COUNTRY
) -> DataFrame:
    """Count distinct trials and total site rows per state in `country`."""
    return _aggregate_sites_by(
        tables, since, count_sites_by_trial_state(tables, since, country), "state"
    )


def class_reach(tables: Tables, since: date = ANALYSIS_START) -> DataFrame:
    """Return the distinct country count and the mean countries per trial with sites, by lead sponsor class.

    A trial whose sites all have a null country counts only in the denominator, so the mean can be below 1.
    """
    trial_classes_df = (
        led_trials(tables, since)
        .filter(col("sponsor_class").isNotNull())
        .select("nct_id", "sponsor_class")
    )
    # Flag one row per trial and class to avoid both distinct counts. The number of countries bounds the window size.
    is_first_row = (
        row_number().over(
            Window.partitionBy("nct_id", "sponsor_class").orderBy("country")
        )
        == 1
    )
    trial_country_count = F.sum(
        when(col("country").isNotNull(), col("trials")).otherwise(0)
    )
    return (
        count_sites_by_trial_country(tables, since)
        .join(trial_classes_df.distinct(), "nct_id")
        .withColumn("opens_trial", is_first_row)
        .groupBy("sponsor_class", "country")
        .agg(count("*").alias("trials"), count_if("opens_trial").alias("opened"))
        .groupBy("sponsor_class")
        .agg(
            count("country").alias("countries_reached"),
            F.sum("opened").alias("trials_with_locations"),
            rounded_ratio(trial_country_count, F.sum("opened"), 2).alias(
                "avg_countries_per_trial"
            ),
        )
        .transform(
            views.in_report_order, desc("trials_with_locations"), "sponsor_class"
        )
    )
