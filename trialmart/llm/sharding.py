"""Split a corpus into shards that preserve its source distribution, using proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source. The row of rank r among n gets the fractional
rank (r - 0.5) / n, which spaces every source evenly over the unit interval. When sorted by that fraction, any
contiguous range of rows contains each source in proportion, including every shard and every part of a shard.
Both rankings use range partitioning, so a source of any size is distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64

from trialmart.operators.joins import lookup_join
from trialmart.operators.ordering import with_row_numbers
from trialmart.sources.scratch import materialize, materialize_with_metric


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    carry: Sequence[Column | str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row of `docs` (`doc_id`, `source`) a `shard` and a `slot`, consecutive from 0 within each shard.

    The result has the `carry` columns, which should be narrow, plus `shard` and `slot`. Shard sizes differ by at most
    one row; with fewer rows than shards, some are empty. A null source is treated as its own source. Every row gets
    its own slot, even with a null or duplicate id. Ties are broken by source and then by the `carry` values.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    shuffle_key = xxhash64(lit(seed), "doc_id")
    projected = docs.select(
        struct(*carry).alias("carried"), "source", shuffle_key.alias("draw")
    )
    rows, row_count = materialize_with_metric(projected, count("*"))

    numbered_by_source = with_row_numbers(rows, ["source", "draw", "carried"], "number")
    source_ranges = numbered_by_source.groupBy("source").agg(
        F.min("number").alias("first"), count("*").alias("rows")
    )
    fractional_rank = (col("number") - col("first") + 0.5) / col("rows")
    ranked = lookup_join(numbered_by_source, source_ranges, ["source"]).select(
        "carried", "source", fractional_rank.alias("fraction")
    )
    interleaved = with_row_numbers(
        materialize(ranked), ["fraction", "source"], "number"
    )

    shard_sql = f"int((number - 1) * {shards} div {max(row_count, 1)})"
    shard_offset_sql = f"({shard_sql} * {row_count}L + {shards - 1}) div {shards}"
    return interleaved.selectExpr(
        "carried.*", f"{shard_sql} AS shard", f"number - 1 - {shard_offset_sql} AS slot"
    )


def write_shards(docs: DataFrame, path: str, shards: int, *, seed: int = 0) -> None:
    """Write `docs` to the new folder `path` as Parquet, partitioned by `shard` and sorted by `slot` across its files.

    The texts are shuffled only for the join with their shard assignments and for the final sort. Existing `shard` or
    `slot` columns in `docs` are replaced.
    """
    docs = docs.drop("shard", "slot")
    # Rows with the same id and digest are duplicates, so it does not matter which one gets which slot.
    row_key = struct("doc_id", xxhash64(to_json(struct("*"))).alias("digest")).alias(
        "identity"
    )
    assignments = assign_shards(docs, shards, carry=[row_key], seed=seed)
    unique_docs = docs.select(row_key, struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )
    sharded_docs = assignments.join(unique_docs, "identity").select(
        "row.*", "shard", "slot"
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
