import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.builders import arrow_rows, make_df, collect_sorted, run_duckdb_sql, tables
from trialmart.catalog import get_sql_definition
from trialmart.network import partnerships, queries
from trialmart.operators import graph
from trialmart.operators.communities import (
    _merge_small_communities,
    _move_nodes,
    find_communities,
)
from trialmart.operators.page_rank import page_rank
from trialmart.sources.metrics import write_and_measure

MEMBERSHIP_SCHEMA = "node BIGINT, circle INT, is_member BOOLEAN, is_tied BOOLEAN"


def make_edges_df(spark, weights):
    symmetric_edges = [
        (*edge, weight)
        for (a, b), weight in weights.items()
        for edge in ((a, b), (b, a))
    ]
    return make_df(spark, "src BIGINT, dst BIGINT, weight BIGINT", symmetric_edges)


def reference_page_rank(weights):
    """Return the expected `{node: (strength, score)}` by solving the PageRank linear system directly."""
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        matrix[node_index[a], node_index[b]] = matrix[node_index[b], node_index[a]] = (
            weight
        )
    strengths = matrix.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * matrix / strengths, np.full(len(nodes), 0.15)
    )
    return {
        node: (strengths[index], pytest.approx(scores[index], rel=1e-3))
        for node, index in node_index.items()
    }


def test_connected_components_finds_one_component_per_long_chain(spark):
    ascending = list(range(400))
    shuffled = random.Random(1).sample(range(1000, 1300), 300)
    chains = [ascending, shuffled, [-1, 2**62]]
    weights = {
        edge: 1 for chain in chains for edge in zip(chain, chain[1:], strict=False)
    }

    components = defaultdict(list)
    for node, component in collect_sorted(
        graph.connected_components(make_edges_df(spark, weights))
    ):
        components[component].append(node)
    assert sorted(components.values()) == sorted(map(sorted, chains))


def test_page_rank_converges_where_power_iteration_oscillates(spark):
    star = {(0, leaf): 1 + leaf % 3 for leaf in range(1, 1500)}
    chain = {(node, node + 1): 10 ** (node % 5) for node in range(2000, 2040)}
    weights = star | chain | {(3000, 3001): 7}
    ranks = page_rank(make_edges_df(spark, weights)).collect()
    assert {
        node: (strength, score) for node, strength, score in ranks
    } == reference_page_rank(weights)


def test_sponsor_influence_matches_reference_on_messy_data_with_overlapping_consortia(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(partnerships, "CONSORTIUM_SIZE", 1)
    collaborations = arrow_rows(
        run_duckdb_sql(messy_dir, get_sql_definition("collaborations"))
    )
    weights = Counter(
        (low, high)
        for _, low, high in {(trial, *sorted(edge)) for trial, *edge in collaborations}
    )
    sponsor_ids = run_duckdb_sql(messy_dir, "FROM sponsors")["sponsor_id"].to_pylist()
    defaults = dict.fromkeys(sponsor_ids, (0, 0.15))

    actual = queries.sponsor_influence(spark, messy_dir).collect()
    assert {
        sponsor_id: (strength, score) for sponsor_id, strength, score in actual
    } == defaults | reference_page_rank(weights)


def test_sponsor_networks_avoid_pair_explosion_for_large_consortium(spark):
    leads = range(30_000)
    collaborators = range(29_999, 50_000)
    links = [("giant", sponsor_id, "LEAD") for sponsor_id in leads]
    links += [("giant", sponsor_id, "COLLABORATOR") for sponsor_id in collaborators]
    links += [
        ("small", 0, "LEAD"),
        *(("small", sponsor_id, "COLLABORATOR") for sponsor_id in (1, 40_000, 50_000)),
    ]
    sponsors = [(sponsor_id, str(sponsor_id)) for sponsor_id in range(50_002)]
    registry = tables(
        spark, trials=[("giant",), ("small",)], sponsors=sponsors, trial_sponsors=links
    )

    result_df = partnerships.find_sponsor_networks(registry).filter(
        "sponsor_id IN (0, 1, 2, 29999, 40000, 50000, 50001)"
    )

    assert collect_sorted(result_df) == [
        (0, 20_003, 0, 50_001),
        (1, 20_002, 0, 50_001),
        (2, 20_001, 0, 50_001),
        (29_999, 49_999, 0, 50_001),
        (40_000, 30_000, 0, 50_001),
        (50_000, 1, 0, 50_001),
        (50_001, 0, 50_001, 1),
    ]


def test_community_detection_converges_on_clusters_connected_by_hubs(
    spark, monkeypatch
):
    metrics = []

    def spy(*args):
        metrics.append(write_and_measure(*args))
        return metrics[-1]

    monkeypatch.setattr("trialmart.operators.communities.write_and_measure", spy)
    rng = random.Random(2)
    hubs = [1, 2]
    isolated = 3
    clusters = [list(range(start, start + 8)) for start in range(10, 90, 10)]
    pairs = [rng.sample(cluster, 2) for cluster in clusters for _ in range(40)]
    pairs += [
        (hub, member)
        for hub in hubs
        for cluster in clusters
        for member in cluster
        for _ in range(3)
    ]
    links = [
        (f"T{number}", sponsor_id, role)
        for number, pair in enumerate(pairs)
        for sponsor_id, role in zip(pair, ("LEAD", "COLLABORATOR"), strict=True)
    ]
    registry = tables(
        spark,
        trials=[(f"T{number}",) for number in range(len(pairs))],
        sponsors=[
            (sponsor_id, f"S{sponsor_id}")
            for sponsor_id in [*hubs, isolated, *sum(clusters, [])]
        ],
        trial_sponsors=links,
    )

    actual = {
        row.sponsor_id: row for row in partnerships.communities(registry).collect()
    }

    modularities = [modularity for _, modularity, _ in metrics]
    assert (
        modularities[0] + 0.3 < max(modularities) <= max(modularities[:-2]) + 2 * 0.002
    )
    communities = defaultdict(list)
    for sponsor_id in sorted(actual.keys() - hubs):
        communities[actual[sponsor_id].community_id].append(sponsor_id)
    assert sorted(communities.values()) == [[isolated], *clusters]
    assert tuple(actual[isolated]) == (isolated, isolated, 1, 0, 0)
    for sponsor_id, row in actual.items():
        partners = [
            actual[sum(pair) - sponsor_id] for pair in pairs if sponsor_id in pair
        ]
        assert row.strength == len(partners)
        assert row.internal_strength == sum(
            partner.community_id == row.community_id for partner in partners
        )


def test_move_nodes_bounds_missed_gain_and_finds_best_move_with_more_candidates(spark):
    # The best community has the lowest mass in each of the moving node's three circles (hyperedges),
    # but is the only one present in all of them.
    moving_node, best = 0, 1
    memberships = [(moving_node, circle, False, True, 1.0) for circle in range(3)]
    memberships += [(best, circle, True, False, 0.9) for circle in range(3)]
    memberships += [(node, node % 3, True, False, 1.0) for node in range(10, 70)]
    circles_df = make_df(
        spark,
        "node BIGINT, circle INT, is_member BOOLEAN, is_tied BOOLEAN, mass DOUBLE",
        memberships,
    )
    state_df = make_df(
        spark,
        "node BIGINT, volume DOUBLE, community BIGINT",
        [(node, 1.0, -node) for node in range(70)],
    )

    narrow, wide = (
        _move_nodes(circles_df, state_df, 0.0, max_candidates, 0).first()
        for max_candidates in (16, 64)
    )

    assert narrow.community != -best and narrow.overlooked >= 2.7 - 1.0
    assert (wide.community, wide.overlooked) == (-best, 0)


@pytest.mark.parametrize("side", [17, 10_000])
def test_strength_counts_all_consortium_edges_without_materializing_them(spark, side):
    links = [
        ("T", sponsor_id, "LEAD" if sponsor_id < side else "COLLABORATOR")
        for sponsor_id in range(2 * side)
    ]
    sponsors = [(sponsor_id, str(sponsor_id)) for sponsor_id in range(2 * side)]
    result_df = partnerships.communities(
        tables(spark, trials=[("T",)], sponsors=sponsors, trial_sponsors=links)
    )
    assert collect_sorted(result_df.groupBy("strength").count()) == [(side, 2 * side)]


@pytest.mark.parametrize(
    ("attachment", "joins"), [(0.125, True), (0.126, False), (0.0, True)]
)
def test_small_community_merge_counts_edges_in_hyperedge_with_many_communities(
    spark, attachment, joins
):
    # The target community accounts for 5 of the source's total edge weight of 40, but only when counting the
    # circle (hyperedge) in which it has the lowest mass of 36 communities.
    source = 0
    target = 1
    target_member = 2
    others = range(10, 45)
    memberships = [(source, circle, False, True, 1.0) for circle in ("pair", "wide")]
    memberships += [
        (target, "pair", True, False, 4.99),
        (target_member, "wide", True, False, 0.01),
    ]
    memberships += [(node, "wide", True, False, 1.0) for node in others]
    nodes = [
        (source, 40.0, source),
        (target, 50.0, target),
        (target_member, 1.0, target),
        *((node, 1.0, node) for node in others),
    ]
    circles_df = make_df(
        spark,
        "node BIGINT, circle STRING, is_member BOOLEAN, is_tied BOOLEAN, mass DOUBLE",
        memberships,
    )
    state_df = make_df(spark, "node BIGINT, volume DOUBLE, community BIGINT", nodes)

    labels = dict(
        _merge_small_communities(circles_df, state_df, 0.0, attachment)
        .select("node", "community")
        .collect()
    )

    assert (labels[source] == labels[target]) == joins
    assert all(labels[node] == node for node in others)


def spy_on_community_passes(monkeypatch):
    """Patch `_move_nodes` and return a list that records `(args, result)` for each community detection pass."""
    passes = []

    def spy(*args):
        passes.append((args, _move_nodes(*args)))
        return passes[-1][1]

    monkeypatch.setattr("trialmart.operators.communities._move_nodes", spy)
    return passes


def test_duplicate_edges_are_aggregated_before_moving_nodes(spark, monkeypatch):
    passes = spy_on_community_passes(monkeypatch)
    memberships = [
        (2 * (circle % 2) + side, circle, True, True)
        for circle in range(1000)
        for side in range(2)
    ]

    labels = dict(
        find_communities(make_df(spark, MEMBERSHIP_SCHEMA, memberships)).collect()
    )

    assert labels[0] == labels[1] != labels[2] == labels[3]
    args, _ = passes[-1]
    assert sum(arg.count() for arg in args if isinstance(arg, DataFrame)) <= 12


@pytest.mark.usefixtures("like_a_cluster")
def test_aggregating_small_hyperedges_into_edges_preserves_moves_and_merges(
    spark, monkeypatch
):
    passes, rng, memberships = (
        spy_on_community_passes(monkeypatch),
        random.Random(3),
        [],
    )
    for circle, size in enumerate([2, 2, 3] * 30 + [15, 16, 17, 30]):
        memberships += [
            (node, circle, True, True)
            for node in rng.sample(range(rng.choice([40, 120])), size)
        ]
    memberships += [(node, rng.randrange(94), False, True) for node in range(120, 140)]
    members = [
        (node, circle) for node, circle, is_member, _ in memberships if is_member
    ]
    edges = [
        (a, b)
        for a, circle_a, _, _ in memberships
        for b, circle_b in members
        if circle_a == circle_b and a != b
    ]
    mass = {node: count**-0.5 for node, count in Counter(a for a, _ in edges).items()}
    all_circles_df = make_df(
        spark,
        f"{MEMBERSHIP_SCHEMA}, mass DOUBLE",
        [(*row, mass[row[0]]) for row in memberships],
    )

    find_communities(make_df(spark, MEMBERSHIP_SCHEMA, memberships), min_gain=1.0)

    (
        large_circles_df,
        state_df,
        volume_penalty,
        max_candidates,
        pass_no,
        edges_df,
    ), moved_df = passes[1]
    volumes = {
        node: sum(mass[a] * mass[b] for a, b in edges if a == node) for node in mass
    }
    assert dict(state_df.select("node", "volume").collect()) == pytest.approx(volumes)
    assert collect_sorted(large_circles_df.select("circle").distinct()) == [
        (91,),
        (92,),
        (93,),
    ]
    expected = collect_sorted(
        _move_nodes(all_circles_df, state_df, volume_penalty, max_candidates, pass_no)
    )
    assert collect_sorted(moved_df) == [
        pytest.approx(row, abs=1e-8) for row in expected
    ]
    merged = dict(
        _merge_small_communities(
            large_circles_df, state_df, volume_penalty, 0.25, edges_df
        ).collect()
    )
    assert merged == dict(
        _merge_small_communities(
            all_circles_df, state_df, volume_penalty, 0.25
        ).collect()
    )
    assert (
        1 < len(set(merged.values())) < state_df.select("community").distinct().count()
    )


def test_similar_sponsors_matches_brute_force_jaccard(spark, messy_dir):
    from_clause = f"FROM ({get_sql_definition('leads')}) JOIN ({get_sql_definition('studied_conditions')}) USING (nct_id)"
    grouped = run_duckdb_sql(
        messy_dir,
        f"SELECT sponsor_id, list(DISTINCT condition_id) {from_clause} GROUP BY ALL",
    )
    portfolios = {
        sponsor_id: set(conditions)
        for sponsor_id, conditions in arrow_rows(grouped)
        if len(conditions) >= 5
    }

    actual = collect_sorted(queries.similar_sponsors(spark, messy_dir))

    assert [row[:2] for row in actual] == sorted(
        (sponsor_id, len(own)) for sponsor_id, own in portfolios.items()
    )
    for sponsor_id, _, peer_id, similarity in actual:
        own = portfolios[sponsor_id]
        scores = {
            peer: len(own & other) / len(own | other)
            for peer, other in portfolios.items()
            if peer != sponsor_id
        }
        best_score = max(scores.values())
        assert (
            similarity
            == scores.get(peer_id)
            == (best_score if best_score >= 0.5 else None)
        )
