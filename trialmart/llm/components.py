"""Cluster near-duplicates by finding the connected components of their similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmart.operators.graph import connected_components
from trialmart.operators.joins import lookup_join
from trialmart.sources.scratch import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` in `edges_df` (`src`, `dst`) with the lowest node in its component as `component_id`."""
    symmetric_edges_df = edges_df.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    components_df = materialize(connected_components(symmetric_edges_df))
    component_ids_df = components_df.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return lookup_join(components_df, component_ids_df, ["component"]).select(
        "node", "component_id"
    )
