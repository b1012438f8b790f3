"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# A hot key is split into salt buckets of about this many left rows, which limits a task's output to roughly
# this multiple of its input. Adaptive query execution (AQE) sizes tasks by input only.
ROWS_PER_SALT_BUCKET = 16

# Caps on broadcast size and row replication. Beyond them salting is coarser, but the join is still complete.
MAX_HOT_KEYS = 10_000
MAX_PARTS = 4_096


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe many-to-one join that lets AQE split hot keys. `lookup_df` has one row per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. That fails in the most common case, joining a DataFrame to its own
    aggregate. A null-safe comparison partitions by its own expressions, so this join neither reuses
    upstream partitioning nor passes one downstream. A small lookup table is still broadcast instead.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread them across tasks.

    AQE detects skew by input size, so it misses a key with few input rows but high fan-out. Here the
    left rows of the most frequent keys are hashed into salt buckets, and only those keys' right rows
    are replicated to each bucket.
    """
    keys = list(keys)
    # Null keys never match. Filtering them here gives both uses of `left` the same plan, which Spark then reuses.
    for key in keys:
        left = left.filter(col(key).isNotNull())
    key_counts = left.groupBy(*keys).count().filter(col("count") > ROWS_PER_SALT_BUCKET)
    required_buckets = least(ceil(col("count") / ROWS_PER_SALT_BUCKET), lit(MAX_PARTS))
    hot_keys = broadcast(
        key_counts.orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, required_buckets.alias("_parts"))
    )

    bucket_count = coalesce("_parts", lit(1))
    salted_left = left.join(hot_keys, keys, "left").select(
        *left.columns, pmod(xxhash64(*left.columns), bucket_count).alias("_part")
    )
    replicated_right = right.join(hot_keys, keys, "left").select(
        *right.columns, explode(sequence(lit(0), bucket_count - 1)).alias("_part")
    )
    # Force a sort-merge join: a broadcast join would leave a hot key's buckets in the task that read them.
    return (
        salted_left.hint("merge").join(replicated_right, [*keys, "_part"]).drop("_part")
    )
