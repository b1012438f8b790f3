"""Entry points for the model jobs. Each reads a data folder or store and writes models, results and metrics to `output`."""

from pyspark.sql import DataFrame, SparkSession

from trialmart.models import outcomes, segments, site_picks, sponsor_class, topics
from trialmart.sources.scratch import resolve_output_folder
from trialmart.sources.store import Store
from trialmart.sources.tables import open_tables


def termination_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on terminated and completed trials, and score the active ones."""
    store = Store(spark, resolve_output_folder(spark, output))
    return outcomes.termination_risk(open_tables(spark, data_dir), store)


def duration_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a duration model on completed trials, and forecast the duration of the active ones."""
    store = Store(spark, resolve_output_folder(spark, output))
    return outcomes.duration_forecast(open_tables(spark, data_dir), store)


def impute_sponsor_class(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the class of unclassified sponsors from their names."""
    store = Store(spark, resolve_output_folder(spark, output))
    return sponsor_class.impute_classes(open_tables(spark, data_dir), store)


def sponsor_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster lead sponsors into five segments by the type and outcome of their trials."""
    store = Store(spark, resolve_output_folder(spark, output))
    return segments.segment_sponsors(open_tables(spark, data_dir), store)


def stop_reason_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster trial stop reasons into topics, and assign each stopped trial to one."""
    store = Store(spark, resolve_output_folder(spark, output))
    return topics.assign_stop_reason_topics(open_tables(spark, data_dir), store)


def recommend_sites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend ten new facilities to each lead sponsor."""
    store = Store(spark, resolve_output_folder(spark, output))
    return site_picks.recommend_facilities(open_tables(spark, data_dir), store)
