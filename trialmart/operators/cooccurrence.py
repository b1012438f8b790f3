"""Exact co-occurrence counts for items in baskets, such as the conditions of a trial.

The input has one row per distinct `(basket, item)`; it is read several times, so pass a table scan. A
very wide basket is never collected into an array or a single task, and its cost is quadratic only if
that many pairs are requested.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    sort_array,
    when,
)

from trialmart.operators.joins import lookup_join, salted_join
from trialmart.operators.rows import top_n_per_key, union_all
from trialmart.sources.scratch import materialize_with_metric

_WIDE_BASKET_THRESHOLD = 64
_MAX_COLLECTED_ITEMS = 1024

# Maximum number of wide baskets deferred per item; any others go through the regular self-join.
_MAX_DEFERRED_BASKETS = 100


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Return one `basket` per set of duplicates, with its `width` and number of `copies`.

    Baskets are duplicates if their sorted items and other columns match. Single-item baskets are dropped, and
    baskets too wide to collect are not deduplicated.
    """
    attribute_columns = basket_items.drop("basket", "item").columns
    widths = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("width"))
        .filter(col("width") > 1)
    )
    is_collectable = col("width") <= _MAX_COLLECTED_ITEMS
    return (
        lookup_join(basket_items, widths.filter(is_collectable), ["basket"])
        .groupBy("basket", "width", *attribute_columns)
        .agg(sort_array(collect_list("item")).alias("items"))
        .groupBy("items", "width", *attribute_columns)
        .agg(F.min("basket").alias("basket"), count("*").alias("copies"))
        .select("basket", "width", "copies")
        .union(widths.filter(~is_collectable).withColumn("copies", lit(1)))
    )


def _filter_and_flag_members(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Keep rows that can be part of a frequent pair, adding the item's `support` and a deferral flag (`set_aside`).

    Each item defers up to `min_count - 1` of its widest non-duplicated baskets. Baskets are ranked the same way
    for all items, so two items that share `min_count` baskets have at least one that neither defers.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("support"))
        .filter(col("support") >= min_count)
    )
    eligible = lookup_join(
        lookup_join(basket_items, _deduplicate_baskets(basket_items), ["basket"]),
        frequent_items,
        ["item"],
    )
    deferred = top_n_per_key(
        eligible.filter((col("width") > _WIDE_BASKET_THRESHOLD) & (col("copies") == 1)),
        ["item"],
        [desc("width"), "basket"],
        min(min_count - 1, _MAX_DEFERRED_BASKETS),
        "width_rank",
    )
    ranked = eligible.join(
        deferred.select("basket", "item", "width_rank"), ["basket", "item"], "left"
    )
    return ranked.select(
        *basket_items.columns,
        "copies",
        "support",
        col("width_rank").isNotNull().alias("set_aside"),
    )


def generate_pair_occurrences(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return one row per basket and item pair (`item_a < item_b`), with both supports and the basket's other columns.

    Duplicate baskets are expanded once, so a pair's count is the sum of `copies`. The result is complete
    for every pair in at least `min_count` baskets; rarer pairs may be missing rows. Deferred wide baskets
    are not self-joined, only probed for the candidate pairs found in other baskets.
    """
    flagged, deferred_count = materialize_with_metric(
        _filter_and_flag_members(basket_items, min_count), count_if("set_aside")
    )
    passthrough_columns = [*basket_items.drop("item").columns, "copies"]

    def select_join_side(suffix: str, *keep_columns: str) -> DataFrame:
        suffixed_columns = (
            col(name).alias(f"{name}_{suffix}")
            for name in ("item", "support", "set_aside")
        )
        return flagged.select(*keep_columns, *suffixed_columns)

    side_a = select_join_side("a", *passthrough_columns)
    side_b = select_join_side("b", "basket")
    non_deferred_a = side_a.filter(~col("set_aside_a"))
    non_deferred_b = side_b.filter(~col("set_aside_b"))
    pair_dfs = [
        salted_join(non_deferred_a, non_deferred_b, ["basket"]).filter(
            col("item_a") < col("item_b")
        )
    ]
    if deferred_count:
        candidates = pair_dfs[0].select("item_a", "item_b").distinct()
        pair_dfs += [
            candidates.join(side_a.filter("set_aside_a"), "item_a").join(
                side_b, ["basket", "item_b"]
            ),
            candidates.join(side_b.filter("set_aside_b"), "item_b").join(
                non_deferred_a, ["basket", "item_a"]
            ),
        ]
    return union_all(pair_dfs).select(
        *passthrough_columns, "item_a", "item_b", "support_a", "support_b"
    )


def _count_itemsets(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("items").agg(F.sum("copies").alias("count"))


def _extend_itemsets(occurrences: DataFrame, size: int) -> DataFrame:
    """Build itemsets of `size + 1` by joining, within each basket, one itemset's suffix to another's prefix."""
    items = col("items")
    by_suffix = occurrences.select(
        "basket", "copies", F.slice(items, 2, size - 1).alias("overlap"), "items"
    )
    by_prefix = occurrences.select(
        "basket",
        F.slice(items, 1, size - 1).alias("overlap"),
        items[size - 1].alias("last"),
    )
    joined = salted_join(by_suffix, by_prefix, ["basket", "overlap"])
    return joined.select(
        "basket", "copies", array_append(items, col("last")).alias("items")
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return every itemset of 2 to `max_size` items in at least `min_count` baskets, as sorted `items` and `count`.

    Itemsets grow one item at a time from the occurrences of smaller frequent ones (AprioriTid; Agrawal and
    Srikant, 1994). MLlib's FP-growth has no size limit, so a few baskets that share sixty items would
    make it enumerate every subset of them.
    """
    # Put the rarer item first, so that a very common item starts few itemsets and causes little join fan-out.
    item_a, item_b = col("item_a"), col("item_b")
    rarer_first = when(
        col("support_a") <= col("support_b"), array(item_a, item_b)
    ).otherwise(array(item_b, item_a))
    occurrences = generate_pair_occurrences(basket_items, min_count).select(
        "basket", "copies", rarer_first.alias("items")
    )

    levels = []
    for size in range(2, max_size + 1):
        frequent_itemsets = _count_itemsets(occurrences).filter(
            col("count") >= min_count
        )
        if size == max_size:
            levels.append(frequent_itemsets)
            break
        frequent_occurrences, occurrence_count = materialize_with_metric(
            lookup_join(occurrences, frequent_itemsets, ["items"], "left_semi"),
            count("*"),
        )
        levels.append(_count_itemsets(frequent_occurrences))
        if not occurrence_count:
            break
        occurrences = _extend_itemsets(frequent_occurrences, size)
    return union_all(levels).withColumn("items", sort_array("items"))
