"""Community detection by modularity-maximising label propagation (Barber and Clark, 2009), linear per iteration.

The input is a hypergraph with rows `(node, circle, is_member, is_tied)`. `circle` identifies the hyperedge,
`is_member` marks its members, and `is_tied` marks the nodes linked to all its other members. Links are normalised by
the degrees of both endpoints, since a link to a hub carries little information. The weight is the product of one
`mass` per endpoint, so the total mass per hyperedge and community gives the exact weight between a node and a
community, at a cost linear in the number of rows regardless of hyperedge size.

Most hyperedges are small and repeatedly link the same nodes. These are aggregated once into one edge per `node` and
`partner`, so an iteration reads only the distinct edges and the large hyperedges, which are never expanded into pairs.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    nvl,
    struct,
    when,
    xxhash64,
)

from trialmart.operators.graph import connected_components, relabel
from trialmart.operators.joins import lookup_join
from trialmart.operators.rows import top_n_per_key, union_all
from trialmart.sources.metrics import write_and_measure
from trialmart.sources.scratch import materialize, materialize_with_metric

# Initially only this many communities per hyperedge, the top ones by mass, are candidate moves. Each iteration bounds
# the gain this pruning may have missed, and the limit is raised until the bound allows the search to stop.
_INITIAL_CANDIDATE_LIMIT = 16
_MAX_IDLE_PASSES = 2


def _sum_by_hyperedge_and_community(memberships: DataFrame, value: Column) -> DataFrame:
    return (
        memberships.filter("is_member")
        .groupBy("circle", "community")
        .agg(F.sum(value).alias("total"))
    )


def _total_excluding_self(value: Column) -> Column:
    """Return a hyperedge's `total` minus the current node's own contribution."""
    return nvl("total", lit(0)) - when(col("is_member"), value).otherwise(0)


def _score_candidate_communities(
    memberships: DataFrame, totals: DataFrame, candidate_limit: int, iteration: int
) -> DataFrame:
    """For each `is_tied` row, compute the weight (`pull`) to its hyperedge's other candidate communities (`option`).

    The weight of the last candidate is an upper bound for every pruned community, and is returned as `slack`.
    """
    order_by = [
        F.round("total", 9).desc(),
        xxhash64(lit(iteration), "community"),
        "community",
    ]
    top_communities = top_n_per_key(
        totals, ["circle"], order_by, candidate_limit, "rank"
    ).withColumnRenamed("community", "option")
    return lookup_join(
        memberships.filter("is_tied"), top_communities, ["circle"]
    ).withColumns(
        {
            "pull": expr("if(option = community, 0, mass * total)"),
            "slack": expr(f"if(rank = {candidate_limit}, mass * total, NULL)"),
        }
    )


def _move_nodes(
    hyperedges: DataFrame,
    state: DataFrame,
    volume_penalty: float,
    candidate_limit: int,
    iteration: int,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Move each node to the community with the highest modularity gain.

    `merit` is the node's contribution to modularity before the move. `overlooked` is an upper bound on how much a
    fully or partly pruned move could have beaten the chosen one. To prevent labels from oscillating between
    neighbours, a different fifth of the nodes is skipped in each iteration, and of two singleton communities only the
    one with the higher id joins the other.
    """
    state = state.select("node", "volume", "community")
    community_stats = (
        state.groupBy("community")
        .agg(F.sum("volume"), count("*") == 1)
        .toDF("option", "crowd", "is_lone")
    )
    memberships = lookup_join(hyperedges, state, ["node"])
    totals = _sum_by_hyperedge_and_community(memberships, col("mass"))
    mass = col("mass")
    current_weights = lookup_join(
        memberships.filter("is_tied"), totals, ["circle", "community"], "left"
    ).withColumns(
        {"option": col("community"), "pull": mass * _total_excluding_self(mass)}
    )
    candidates = union_all(
        [
            current_weights,
            _score_candidate_communities(
                memberships, totals, candidate_limit, iteration
            ),
        ]
    )
    weights = lookup_join(
        candidates.withColumn("stays", expr("option = community")),
        community_stats,
        ["option"],
    )
    if edges is not None:
        assignments = lookup_join(
            state.withColumnRenamed("community", "option"), community_stats, ["option"]
        )
        stay_candidates = assignments.selectExpr("*", "true AS stays", "0D AS pull")
        neighbour_candidates = assignments.selectExpr(
            "node AS partner", "option", "crowd", "is_lone", "false AS stays"
        )
        weights = union_all(
            [
                weights,
                stay_candidates,
                lookup_join(
                    edges.withColumnRenamed("weight", "pull"),
                    neighbour_candidates,
                    ["partner"],
                ),
            ]
        )

    candidate_totals = weights.groupBy("node", "option").agg(
        *(expr(f"sum({name}) AS {name}") for name in ("pull", "slack")),
        *(
            expr(f"max({name}) AS {name}")
            for name in ("volume", "crowd", "is_lone", "stays")
        ),
    )
    # Round so that floating-point summation order across tasks cannot affect tie-breaking.
    gain_expr = f"round(pull - {volume_penalty!r}D * volume * (crowd - if(stays, volume, 0)), 9) AS gain"
    best_moves = (
        candidate_totals.selectExpr("*", gain_expr)
        .groupBy("node")
        .agg(
            expr("max(volume) AS volume"),
            expr("max(option) FILTER (WHERE stays) AS community"),
            expr(
                "max_by(struct(option, is_lone), struct(gain, stays, -option)) AS best"
            ),
            expr("bool_or(stays AND is_lone) AS is_alone"),
            expr(
                f"sum(pull - {volume_penalty!r}D * volume * crowd) FILTER (WHERE stays) AS merit"
            ),
            expr(
                "greatest(max(if(stays, 0, gain)) + sum(slack) - max(gain), 0) AS overlooked"
            ),
        )
    )
    skip_condition = f"if(is_alone AND best.is_lone, best.option > community, pmod(xxhash64({iteration}, node), 5) = 0)"
    community_expr = f"if({skip_condition}, community, best.option) AS community"
    return best_moves.selectExpr(
        "node", "volume", community_expr, "merit", "overlooked"
    )


def _merge_small_communities(
    hyperedges: DataFrame,
    state: DataFrame,
    volume_penalty: float,
    merge_threshold: float,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Merge each community into a larger one whose share of its weight is at least `merge_threshold` above chance.

    The expected share is subtracted because a hub's community receives a large share of every community's weight,
    but no more than its size explains.

    Every link is counted without generating all community pairs in a hyperedge. A community outside a hyperedge's
    top `2 / merge_threshold` by mass receives at most a `merge_threshold / 2` share of any community's weight there.
    A merge target must therefore get the other half from hyperedges where it is in the top set. Few candidates pass
    this filter, and exact weights are computed only for those.
    """
    labels = state.select("node", "community")
    memberships = lookup_join(hyperedges, labels, ["node"])
    volumes = state.groupBy("community").agg(F.round(F.sum("volume"), 9))
    dst_masses = _sum_by_hyperedge_and_community(memberships, col("mass")).toDF(
        "circle", "dst", "total"
    )
    src_masses = (
        memberships.filter("is_tied")
        .groupBy("circle", "community")
        .sum("mass")
        .toDF("circle", "src", "mass")
    )
    excess_share = F.round(col("tie") / col("own") - volume_penalty * col("other"), 9)

    edge_weight_dfs = []
    if edges is not None:
        labelled_edges = lookup_join(
            lookup_join(edges, labels.toDF("node", "src"), ["node"]),
            labels.toDF("partner", "dst"),
            ["partner"],
        )
        edge_weight_dfs.append(
            materialize(
                labelled_edges.filter("src != dst").select("src", "dst", "weight")
            )
        )

    def sum_pair_weights(hyperedge_pairs: DataFrame) -> DataFrame:
        weights = union_all(
            [
                hyperedge_pairs.selectExpr("src", "dst", "mass * total AS weight"),
                *edge_weight_dfs,
            ]
        )
        return (
            weights.filter("src != dst")
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("tie"))
        )

    top_communities = dst_masses
    if merge_threshold > 0:
        top_communities = top_n_per_key(
            dst_masses,
            ["circle"],
            [desc("total"), "dst"],
            math.ceil(2 / merge_threshold),
            "rank",
        )
    partial_weights = sum_pair_weights(
        lookup_join(src_masses, top_communities, ["circle"])
    )
    with_volumes = lookup_join(
        lookup_join(partial_weights, volumes.toDF("src", "own"), ["src"]),
        volumes.toDF("dst", "other"),
        ["dst"],
    )
    larger_targets = with_volumes.filter("other > own OR (other = own AND dst < src)")
    candidates = materialize(
        larger_targets.filter(excess_share >= merge_threshold / 2 - 1e-9).drop("tie")
    )
    exact_weights = sum_pair_weights(
        lookup_join(
            lookup_join(src_masses, candidates, ["src"]), dst_masses, ["circle", "dst"]
        )
    )
    merge_targets = materialize(
        lookup_join(exact_weights, candidates, ["src", "dst"])
        .filter(excess_share >= merge_threshold)
        .groupBy("src")
        .agg(max_by("dst", struct(excess_share, -col("dst"))).alias("dst"))
    )
    # A target may itself be merged into another community, so resolve merges transitively.
    return relabel(
        labels,
        "community",
        connected_components(merge_targets.union(merge_targets.select("dst", "src"))),
    )


def compute_degrees(
    hyperedges: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return each `node` with its degree (`ties`), within its own community if `labels` (`node`, `community`) is given."""
    memberships = (
        hyperedges.withColumn("community", lit(0))
        if labels is None
        else lookup_join(hyperedges, labels, ["node"])
    )
    with_counts = lookup_join(
        memberships.filter("is_tied"),
        _sum_by_hyperedge_and_community(memberships, lit(1)),
        ["circle", "community"],
        "left",
    )
    return with_counts.groupBy("node").agg(
        F.sum(_total_excluding_self(lit(1))).alias("ties")
    )


def _expand_small_hyperedges(hyperedges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the large hyperedges, and the small ones as link counts (`ties`) from `node` to `partner`.

    A hyperedge is small if it has fewer members than the initial candidate limit, so it would never be pruned.
    """
    member_counts = hyperedges.filter("is_member").groupBy("circle").count()
    large_ids = materialize(
        member_counts.filter(col("count") >= _INITIAL_CANDIDATE_LIMIT).select("circle")
    )
    members = lookup_join(
        hyperedges.filter("is_member"), large_ids, ["circle"], "left_anti"
    ).selectExpr("circle", "node AS partner")
    pairs = lookup_join(hyperedges.filter("is_tied"), members, ["circle"])
    edges = pairs.groupBy("node", "partner").agg(
        expr("count_if(node != partner) AS ties")
    )
    return materialize(
        lookup_join(hyperedges, large_ids, ["circle"], "left_semi")
    ), materialize(edges)


def _compute_edge_weights(hyperedges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the large hyperedges with each node's `mass`, and the small ones as edges with a `weight`."""
    hyperedges, edges = _expand_small_hyperedges(hyperedges)
    degrees = (
        compute_degrees(hyperedges)
        .union(edges.select("node", "ties"))
        .groupBy("node")
        .agg(F.sum("ties").alias("ties"))
    )
    masses = materialize(
        degrees.filter("ties > 0").selectExpr("node", "1 / sqrt(ties) AS mass")
    )
    with_masses = lookup_join(
        lookup_join(edges, masses, ["node"]),
        masses.toDF("partner", "partner_mass"),
        ["partner"],
    )
    weighted_edges = with_masses.selectExpr(
        "node", "partner", "ties * mass * partner_mass AS weight"
    )
    return materialize(lookup_join(hyperedges, masses, ["node"])), materialize(
        weighted_edges
    )


def find_communities(
    hyperedges: DataFrame,
    resolution: float = 1.0,
    min_gain: float = 0.002,
    merge_threshold: float = 0.125,
) -> DataFrame:
    """Return each linked `node` with its `community`. `hyperedges` is read several times, so pass a table scan.

    Joining a community is penalised in proportion to its volume, which stops one label from taking over the graph.
    The search ends when two consecutive iterations fail to raise modularity by `min_gain`, and the total gain the
    last one may have missed through pruning is provably at most `min_gain`; with a `min_gain` of 0 it has missed
    none. Single-node moves leave communities fragmented, so a final step merges strongly connected fragments. Unlike
    a second level of modularity optimisation, this merge criterion does not loosen as the graph grows.
    """
    (hyperedges, edges), mass = _compute_edge_weights(hyperedges), col("mass")
    with_totals = lookup_join(
        hyperedges.filter("is_tied"),
        _sum_by_hyperedge_and_community(
            hyperedges.withColumn("community", lit(0)), mass
        ),
        ["circle"],
    )
    weights = edges.select("node", "weight").union(
        with_totals.select("node", mass * _total_excluding_self(mass))
    )
    nodes = weights.groupBy("node").agg(F.sum("weight").alias("volume"))
    state, total_volume = materialize_with_metric(
        nodes.withColumn("community", col("node")), F.sum("volume")
    )
    if not total_volume:
        return state.select("node", "community")
    edges = materialize(lookup_join(edges, state.select("node", "volume"), ["node"]))

    # The missed gain is doubled because a move changes modularity at both endpoints of each link.
    metrics = F.round(F.sum("merit") / total_volume, 9), F.round(
        2 * F.sum("overlooked") / total_volume, 9
    )
    best_state = state
    best_modularity = float("-inf")
    idle_iterations = 0
    candidate_limit = _INITIAL_CANDIDATE_LIMIT
    within_tolerance = False
    for iteration in itertools.count():
        next_state = _move_nodes(
            hyperedges,
            state,
            resolution / total_volume,
            candidate_limit,
            iteration,
            edges,
        )
        next_state, modularity, missed_gain_bound = write_and_measure(
            next_state, materialize, *metrics
        )
        idle_iterations = (
            0 if modularity > best_modularity + min_gain else idle_iterations + 1
        )
        if modularity > best_modularity:
            best_state, best_modularity = state, modularity
        if idle_iterations >= _MAX_IDLE_PASSES and within_tolerance:
            return _merge_small_communities(
                hyperedges,
                best_state,
                resolution / total_volume,
                merge_threshold,
                edges,
            )
        state = next_state
        within_tolerance = missed_gain_bound <= min_gain
        # The nth candidate holds at most 1/n of its hyperedge's mass, so a limit of about 2 / min_gain always suffices.
        if idle_iterations and not within_tolerance:
            candidate_limit *= 4
