"""Find sponsors that study the same conditions."""

from pyspark.sql import DataFrame

from trialmart import views
from trialmart.operators.joins import salted_join
from trialmart.operators.set_similarity import near_sets, nearest_sets
from trialmart.sources.tables import Tables


def find_closest_competitors(
    tables: Tables,
    min_conditions: int = 5,
    min_similarity: float = 0.5,
    *,
    exact: bool = False
) -> DataFrame:
    """Find each lead sponsor's nearest neighbour by Jaccard similarity of conditions, if it reaches `min_similarity`.

    Sponsors with fewer than `min_conditions` conditions are excluded, since small portfolios match by
    chance. The default approximate search scales linearly but can occasionally miss a match. The `exact`
    search never misses one, but is quadratic if all conditions are common.
    """
    leads = (
        views.get_lead_sponsor_links(tables)
        .join(tables.trials, "nct_id", "left_semi")
        .select("nct_id", "sponsor_id")
    )
    sponsor_conditions = salted_join(
        views.condition_links(tables).select("nct_id", "condition_id"),
        leads,
        ["nct_id"],
    )
    portfolios = (
        sponsor_conditions.select("sponsor_id", "condition_id")
        .distinct()
        .toDF("owner", "member")
    )
    nearest_neighbours = (nearest_sets if exact else near_sets)(
        portfolios, min_similarity, min_conditions
    )
    return nearest_neighbours.toDF(
        "sponsor_id", "condition_count", "peer_id", "similarity"
    )
