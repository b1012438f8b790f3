"""Count the distinct items reachable through each owner's groups, without generating every owner-item pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from trialmart.operators.joins import lookup_join, salted_join


def count_reachable_items(owner_groups: DataFrame, group_items: DataFrame) -> DataFrame:
    """Return each `owner` with its distinct item count (`reached`), from distinct `(owner, group)` and `(group, item)` rows.

    An owner's largest group contributes only its size. Its other groups are expanded into items, which are
    counted unless they are also in the largest group. This avoids expanding a large group shared by most owners.
    """
    with_sizes = lookup_join(
        owner_groups, group_items.groupBy("group").count(), ["group"]
    )
    largest_groups = with_sizes.groupBy("owner").agg(
        F.max(struct("count", "group")).alias("largest")
    )
    other_groups = lookup_join(owner_groups, largest_groups, ["owner"]).filter(
        col("group") != col("largest.group")
    )
    additional_items = (
        salted_join(group_items, other_groups, ["group"])
        .select("owner", "largest.group", "item")
        .distinct()
        .join(group_items, ["group", "item"], "left_anti")
    )
    counts = largest_groups.select("owner", "largest.count").union(
        additional_items.select("owner", lit(1))
    )
    return counts.groupBy("owner").agg(F.sum("count").alias("reached"))
