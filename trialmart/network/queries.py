"""Sponsor network queries on the six tables in a data folder or store."""

from pyspark.sql import DataFrame, SparkSession

from trialmart.network import competitors, partnerships
from trialmart.sources.tables import open_tables


def sponsor_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared trial count, earliest start date and completion rate for each lead-collaborator pair."""
    return partnerships.summarize_partnerships(open_tables(spark, data_dir))


def sponsor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph."""
    return partnerships.find_sponsor_networks(open_tables(spark, data_dir))


def sponsor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sponsor's centrality in the collaboration graph using weighted PageRank."""
    return partnerships.compute_influence(open_tables(spark, data_dir))


def sponsor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected sponsor communities within the graph's hub-connected components."""
    return partnerships.communities(open_tables(spark, data_dir))


def similar_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sponsor's closest competitor by Jaccard similarity of the conditions they study."""
    return competitors.find_closest_competitors(open_tables(spark, data_dir))
