"""The sponsor collaboration graph. Two sponsors are partners if one leads a trial on which the other collaborates.

Most trials have one lead, so their partnership count is linear in their sponsors. A *consortium* has many leads and
many collaborators, so it is quadratic. Only `summarize_partnerships` enumerates those pairs, as they are its output.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    stack,
    struct,
    when,
)

from trialmart import views
from trialmart.codes import ANALYSIS_START, COLLABORATOR, LEAD
from trialmart.operators import graph
from trialmart.operators.communities import compute_degrees, find_communities
from trialmart.operators.joins import lookup_join, salted_join
from trialmart.operators.page_rank import page_rank
from trialmart.operators.reach import count_reachable_items
from trialmart.sources.scratch import materialize
from trialmart.sources.tables import Tables

# A trial with more than this many sponsors in each role is a consortium. This affects the query plan, not the results.
CONSORTIUM_SIZE = 16


def _join_leads_to_collaborators(
    leads: DataFrame, collaborators: DataFrame
) -> DataFrame:
    """Return one row per trial, `lead_id` and `collaborator_id`, excluding self-pairs. Keeps the other `leads` columns."""
    collaborator_links = collaborators.select(
        "nct_id", col("sponsor_id").alias("collaborator_id")
    )
    pairs = salted_join(
        collaborator_links, leads.withColumnRenamed("sponsor_id", "lead_id"), ["nct_id"]
    )
    return pairs.filter(col("lead_id") != col("collaborator_id"))


def summarize_partnerships(tables: Tables, since: date = ANALYSIS_START) -> DataFrame:
    """Aggregate the shared trial count, earliest start date and trial outcomes for each lead-collaborator pair."""
    leads = views.get_lead_sponsor_links(tables).join(
        views.filter_trials_by_start_date(tables, since), "nct_id"
    )
    collaborators = views.sponsor_links(tables).filter(views.has_role(COLLABORATOR))
    return views.with_completion_rate(
        _join_leads_to_collaborators(leads, collaborators)
        .groupBy("lead_id", "collaborator_id")
        .agg(
            count("*").alias("shared_trials"),
            F.min("start_date").alias("first_start"),
            *views.outcome_counts(),
        )
    )


def _build_participants(tables: Tables) -> DataFrame:
    """Materialize one row per trial and sponsor, for trials that have both a lead and a collaborator.

    Each row has the role flags `leads` and `joins` (collaborator), plus the trial's `first_lead` and `is_consortium`.
    """
    roles = (
        lookup_join(tables.trial_sponsors, tables.sponsors, ["sponsor_id"], "left_semi")
        .groupBy("nct_id", "sponsor_id")
        .agg(
            bool_or(views.has_role(LEAD)).alias("leads"),
            bool_or(views.has_role(COLLABORATOR)).alias("joins"),
        )
        .filter("leads OR joins")
    )
    shared_trials = (
        roles.groupBy("nct_id")
        .agg(
            F.min(when(col("leads"), col("sponsor_id"))).alias("first_lead"),
            least(count_if("leads"), count_if("joins")).alias("smaller_side"),
        )
        .filter(col("smaller_side") > 0)
        .join(tables.trials, "nct_id", "left_semi")
        .select(
            "nct_id",
            "first_lead",
            (col("smaller_side") > CONSORTIUM_SIZE).alias("is_consortium"),
        )
    )
    return materialize(lookup_join(roles, shared_trials, ["nct_id"]))


def _build_small_trial_pairs(participants: DataFrame) -> DataFrame:
    non_consortium = participants.filter(~col("is_consortium"))
    return _join_leads_to_collaborators(
        non_consortium.filter("leads"), non_consortium.filter("joins")
    ).select("nct_id", "lead_id", "collaborator_id")


def _build_first_lead_edges(participants: DataFrame) -> DataFrame:
    return participants.select("nct_id", "first_lead", "sponsor_id").filter(
        "first_lead != sponsor_id"
    )


def _edges(pairs: DataFrame) -> DataFrame:
    """Materialize a symmetric edge list from (trial, sponsor, sponsor) rows, weighted by distinct trial count."""
    endpoint_cols = pairs.columns[1:]
    weights = pairs.groupBy(
        least(*endpoint_cols).alias("low"), greatest(*endpoint_cols).alias("high")
    ).agg(count_distinct("nct_id").alias("weight"))
    return materialize(
        weights.select(
            stack(lit(2), "low", "high", "high", "low").alias("src", "dst"), "weight"
        )
    )


def _build_sponsor_hyperedges(
    participants: DataFrame, **predicates: Column
) -> DataFrame:
    """Return `(sponsor_id, circle)` rows, where `circle` is the hyperedge of a trial's sponsors matching a named predicate."""
    matching_kinds = array_compact(
        array(*(when(predicate, kind) for kind, predicate in predicates.items()))
    )
    memberships = participants.select(
        "sponsor_id", "nct_id", explode(matching_kinds).alias("kind")
    )
    return memberships.select("sponsor_id", struct("nct_id", "kind").alias("circle"))


def _count_partners(participants: DataFrame) -> DataFrame:
    is_lead = col("leads")
    is_collaborator = col("joins")
    memberships = _build_sponsor_hyperedges(
        participants, leading=is_lead, joining=is_collaborator, everyone=lit(True)
    )
    partner_hyperedges = _build_sponsor_hyperedges(
        participants,
        leading=~is_lead,
        joining=~is_collaborator,
        everyone=is_lead & is_collaborator,
    )
    reachable_counts = count_reachable_items(
        partner_hyperedges.toDF("owner", "group"), memberships.toDF("item", "group")
    )
    # A sponsor with both roles in a trial is counted as its own partner, so subtract one.
    self_loop_corrections = (
        participants.filter(is_lead & is_collaborator)
        .select("sponsor_id", lit(-1))
        .distinct()
    )
    return (
        reachable_counts.union(self_loop_corrections)
        .groupBy("owner")
        .sum("reached")
        .toDF("sponsor_id", "partner_count")
    )


def _assign_group_ids(tables: Tables, labels: DataFrame, kind: str) -> DataFrame:
    """Give each sponsor a `<kind>_id` (its group's lowest sponsor id) and `<kind>_size`. Unlabelled sponsors are singletons."""
    sponsor_labels = labels.toDF("sponsor_id", "label")
    groups = sponsor_labels.groupBy("label").agg(
        F.min("sponsor_id").alias("lowest_id"), count("*").alias("members")
    )
    return tables.sponsors.join(
        lookup_join(sponsor_labels, groups, ["label"]), "sponsor_id", "left"
    ).select(
        "sponsor_id",
        coalesce("lowest_id", "sponsor_id").alias(f"{kind}_id"),
        coalesce("members", lit(1)).alias(f"{kind}_size"),
    )


def find_sponsor_networks(tables: Tables) -> DataFrame:
    """Return each sponsor's partner count and its network (connected component) in the collaboration graph."""
    participants = _build_participants(tables)
    # Partnerships connect all sponsors of a trial, so one edge from each to the first lead gives the same components.
    components = graph.connected_components(
        _edges(_build_first_lead_edges(participants))
    )
    return (
        _assign_group_ids(tables, components, "network")
        .join(_count_partners(participants), "sponsor_id", "left")
        .select("sponsor_id", "partner_count", "network_id", "network_size")
        .fillna(0, ["partner_count"])
    )


def compute_influence(
    tables: Tables, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each sponsor's `strength` (weighted degree) and PageRank `score`."""
    participants = _build_participants(tables)
    # A consortium's partnerships are the clique of all its sponsors, minus the lead-only and collaborator-only cliques.
    consortia = participants.filter("is_consortium")
    hyperedges = _build_sponsor_hyperedges(
        consortia,
        everyone=lit(True),
        only_leading=~col("joins"),
        only_joining=~col("leads"),
    )
    cliques = hyperedges.toDF("node", "clique").withColumn(
        "weight", expr("if(clique.kind = 'everyone', 1, -1)")
    )

    ranks = page_rank(
        _edges(_build_small_trial_pairs(participants)), cliques, damping, tolerance
    )
    scored = tables.sponsors.join(
        ranks.withColumnRenamed("node", "sponsor_id"), "sponsor_id", "left"
    )
    return scored.select("sponsor_id", "strength", "score").fillna(
        {"strength": 0, "score": round(1 - damping, 12)}
    )


def _build_partner_hyperedges(participants: DataFrame) -> DataFrame:
    """Materialize hyperedges for each trial's leads, collaborators and all its sponsors, skipping any no sponsor links to.

    Hyperedges get numeric surrogate keys, which are much cheaper to sort and group by than a trial id and role.
    """
    is_lead = col("leads")
    is_collaborator = col("joins")
    hyperedge_specs = [
        (is_lead, ~is_lead),
        (is_collaborator, ~is_collaborator),
        (lit(True), is_lead & is_collaborator),
    ]
    linked_flags = array(
        *(bool_or(is_linked) for _, is_linked in hyperedge_specs)
    ).alias("looked_at")
    trials = (
        participants.groupBy("nct_id")
        .agg(linked_flags)
        .withColumn("number", monotonically_increasing_id())
    )

    def build_incidence(kind: int, is_member: Column, is_linked: Column) -> Column:
        hyperedge_id = col("number") * len(hyperedge_specs) + kind
        is_member = is_member & col("looked_at")[kind]
        return struct(
            hyperedge_id.alias("circle"),
            is_member.alias("is_member"),
            is_linked.alias("is_tied"),
        )

    incidence_cols = inline(
        array(
            *(build_incidence(kind, *spec) for kind, spec in enumerate(hyperedge_specs))
        )
    )
    incidences = lookup_join(participants, materialize(trials), ["nct_id"]).select(
        col("sponsor_id").alias("node"), incidence_cols
    )
    return materialize(incidences.filter("is_member OR is_tied"))


def communities(
    tables: Tables, resolution: float = 1.0, min_gain: float = 0.002
) -> DataFrame:
    """Return each sponsor's community, `strength` (weighted degree) and `internal_strength` within that community.

    All partnerships from all trials are included. A higher `resolution` gives smaller communities, and the search
    stops when modularity no longer improves by `min_gain`.
    """
    hyperedges = _build_partner_hyperedges(_build_participants(tables))
    labels = materialize(find_communities(hyperedges, resolution, min_gain))
    return (
        _assign_group_ids(tables, labels, "community")
        .join(
            compute_degrees(hyperedges).toDF("sponsor_id", "strength"),
            "sponsor_id",
            "left",
        )
        .join(
            compute_degrees(hyperedges, labels).toDF("sponsor_id", "internal_strength"),
            "sponsor_id",
            "left",
        )
        .fillna(0, ["strength", "internal_strength"])
    )
