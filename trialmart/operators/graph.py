"""Connected components of an undirected graph, given as edges `(src, dst, weight)` listed in both directions.

Adjacency lists are never collected, so even a hub on a third of the edges is just many rows. The state
between iterations is materialized to scratch storage and survives executor loss. Isolated nodes are
not included in the results.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    xxhash64,
)

from trialmart.operators.joins import lookup_join
from trialmart.sources.scratch import materialize, materialize_with_metric

_ID_ORDERED_PASSES = 3


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the values of `column` using a two-column (old, new) `mapping`. Unmapped values are unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "_leader"), [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by an arbitrary node in that component.

    In each iteration, every node picks the lowest-ranked of itself and its neighbours as its parent and is
    contracted into its grandparent; the resulting self-loops are dropped. Ranking by a new hash each time shrinks
    the graph by a constant factor on average, so even a long chain takes logarithmically many iterations
    (randomised contraction; Bögeholz et al., 2020). The first iterations rank by id instead: hubs appear early
    and so have low ids, which contracts most of the graph at once.
    """
    remaining_edges = edges.select("src", "dst")
    contractions = []
    for iteration in itertools.count():
        rank = (
            col("choice")
            if iteration < _ID_ORDERED_PASSES
            else xxhash64(lit(iteration), "choice")
        )
        candidates = remaining_edges.select(
            col("src").alias("node"), explode(array("src", "dst")).alias("choice")
        )
        parents = candidates.groupBy("node").agg(
            min_by("choice", rank).alias("component")
        )
        representatives = materialize(relabel(parents, "component", parents))
        contractions.append(representatives)
        contracted_edges = relabel(
            relabel(remaining_edges, "src", representatives), "dst", representatives
        )
        remaining_edges, edge_count = materialize_with_metric(
            contracted_edges.filter("src != dst").distinct(), count("*")
        )
        if not edge_count:
            break

    components = contractions.pop()
    for representatives in reversed(contractions):
        components = relabel(representatives, "component", components)
    return components
