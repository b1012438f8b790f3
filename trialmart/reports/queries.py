"""Entry points that run the dashboard reports with default parameters on the six tables in a data folder or store."""

from pyspark.sql import DataFrame, SparkSession

from trialmart.reports import geography, overview, sponsors, treatments
from trialmart.sources.tables import open_tables


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, completed, active and terminated trial counts and the mean enrollment since 2010."""
    return overview.headline_kpis(open_tables(spark, data_dir))


def starts_by_year_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials by start year and phase, from 2010 to 2025."""
    return overview.starts_by_year_phase(open_tables(spark, data_dir))


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trial counts and percentages by overall status since 2010."""
    return overview.status_mix(open_tables(spark, data_dir))


def class_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial count and completion rate by lead sponsor class."""
    return sponsors.class_completion(open_tables(spark, data_dir))


def top_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 lead sponsors by trial count since 2010, with their completion rates."""
    return sponsors.top_sponsors(open_tables(spark, data_dir))


def class_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean duration of completed trials by lead sponsor class."""
    return sponsors.class_duration(open_tables(spark, data_dir))


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 conditions by trial count since 2010."""
    return treatments.top_conditions(open_tables(spark, data_dir))


def intervention_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trial counts and percentages by primary intervention type since 2010."""
    return treatments.intervention_mix(open_tables(spark, data_dir))


def intervention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drug, biological, radiation and procedure trials by start year, from 2010 to 2025."""
    return treatments.intervention_trend(open_tables(spark, data_dir))


def sites_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials and sites per country."""
    return geography.sites_by_country(open_tables(spark, data_dir))


def sites_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials and sites per state of the United States."""
    return geography.sites_by_state(open_tables(spark, data_dir))


def class_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geographic reach of trials by lead sponsor class."""
    return geography.class_reach(open_tables(spark, data_dir))
