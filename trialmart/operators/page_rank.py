"""Weighted PageRank of an undirected graph, with a guaranteed relative error bound.

The transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration applies and needs
about a third of the steps of power iteration. It stops on an error bound rather than a step count: residuals
of at most `(1 - damping) * (a + b * strength)` imply errors of at most `a * score + b * strength`.
"""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit

from trialmart.operators.joins import lookup_join
from trialmart.operators.rows import union_all
from trialmart.sources.scratch import materialize, materialize_with_metric

_EDGES_PER_SALT_BUCKET = 1_000
_STEPS_PER_CHECKPOINT = 7
_MAX_CHECKPOINTS = 50


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _sum_clique_contributions(members: DataFrame, value_expr: str) -> DataFrame:
    """For each clique member (`dst`), compute `amount` as the clique's weight times the other members' total value."""
    member_values = members.selectExpr(
        "clique", "node", "weight", f"{value_expr} AS value"
    )
    totals = member_values.groupBy("clique").agg(F.sum("value").alias("total"))
    return lookup_join(member_values, totals, ["clique"]).selectExpr(
        "node AS dst", "weight * (total - value) AS amount"
    )


def _build_nodes(edges: DataFrame, cliques: DataFrame | None) -> DataFrame:
    """Return each `node` with its weighted degree (`strength`) and the number of salt buckets for its edges (`parts`)."""
    weight_dfs = [edges.selectExpr("dst", "weight AS amount")]
    if cliques is not None:
        weight_dfs.append(_sum_clique_contributions(cliques, "1"))
    return (
        union_all(weight_dfs)
        .groupBy(col("dst").alias("node"))
        .agg(
            F.sum("amount").alias("strength"),
            ceil(count("*") / _EDGES_PER_SALT_BUCKET).alias("parts"),
        )
    )


def _build_transition_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges with their transition probability (`share`), plus a self-loop per node. Hub edges are salted."""
    out_edges = lookup_join(
        edges, nodes.withColumnRenamed("node", "src"), ["src"]
    ).selectExpr(
        "src", "pmod(xxhash64(dst), parts) AS part", "dst", "weight / strength AS share"
    )
    return out_edges.union(nodes.selectExpr("node", "0", "node", "0D"))


def _send_messages(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Emit one message per edge. Self-loops carry each node's own state, so a step references `state` only once."""
    senders = state.selectExpr("*", "explode(sequence(0, parts - 1)) AS sent_to")
    messages = senders.join(transitions, expr("node = src AND sent_to = part"))
    return messages.selectExpr("*", "guess * share AS amount")


def _aggregate_messages(
    messages: DataFrame, damping: float, chebyshev_weight: float
) -> DataFrame:
    """Compute each node's power-iteration `score` and the accelerated estimate (`guess`) for the next step."""
    aggregated = messages.groupBy("dst").agg(
        expr(f"1 - {damping!r}D + {damping!r}D * sum(amount) AS score"),
        expr("max(strength) FILTER (WHERE src = dst) AS strength"),
        expr("max(parts) FILTER (WHERE src = dst) AS parts"),
        expr("max(guess) FILTER (WHERE src = dst) AS last_guess"),
        expr("max(last_guess) FILTER (WHERE src = dst) AS guess_before_last"),
    )
    estimate_expr = f"{chebyshev_weight!r}D * score + (1 - {chebyshev_weight!r}D) * guess_before_last AS guess"
    return aggregated.selectExpr(
        "dst AS node", "strength", "parts", "score", "last_guess", estimate_expr
    )


def page_rank(
    edges: DataFrame,
    cliques: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return each `node` with its `strength` and PageRank `score`, with a relative error of at most `tolerance`.

    `edges` are `(src, dst, weight)`, listed in both directions. `cliques` are rows `(clique, node, weight)`;
    a clique adds its weight to the edge between every pair of its nodes, at a cost linear in its size.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance positive"
        )
    if cliques is not None and cliques.isEmpty():
        cliques = None
    nodes = _build_nodes(edges, cliques)
    transitions = materialize(_build_transition_edges(edges, nodes))

    state = nodes.withColumns({"guess": lit(1.0), "last_guess": lit(1.0)})
    chebyshev_weights = _chebyshev_weights(damping)
    for _ in range(_MAX_CHECKPOINTS):
        for chebyshev_weight in itertools.islice(
            chebyshev_weights, _STEPS_PER_CHECKPOINT
        ):
            if cliques is None:
                messages = _send_messages(state, transitions)
            else:
                # Cliques read the state again, so materialize it to stop the query plan doubling with each step.
                state = materialize(state)
                clique_messages = _sum_clique_contributions(
                    lookup_join(cliques, state, ["node"]), "guess / strength"
                )
                messages = union_all(
                    [_send_messages(state, transitions), clique_messages]
                )
            state = _aggregate_messages(messages, damping, chebyshev_weight)

        state, min_score_ratio = materialize_with_metric(
            state, F.min(col("score") / col("strength"))
        )
        max_residual = (
            (1 - damping)
            * tolerance
            / 2
            * (1 + max(min_score_ratio or 0.0, 0.0) * col("strength"))
        )
        if state.filter(
            F.abs(col("score") - col("last_guess")) > max_residual
        ).isEmpty():
            return state.select("node", "strength", "score")
    raise RuntimeError(
        f"no tolerance of {tolerance} after {_MAX_CHECKPOINTS * _STEPS_PER_CHECKPOINT} steps"
    )
