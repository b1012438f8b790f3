"""Filter documents by id while avoiding a shuffle of the retained texts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    count,
    expr,
    floor,
    pmod,
    struct,
    xxhash64,
)

from trialmart.sources.scratch import materialize, materialize_with_metric

MAX_BROADCAST_IDS = 1_000_000
# Maximum Bloom filter size, in 4 KiB blocks. More ids raise the false positive rate but never cause false negatives.
MAX_FILTER_BLOCKS = 32_768

_BLOCK_BITS = 2**15
_BITS_PER_ID = 16


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of `docs`, with all columns, whose `doc_id` is not in `excluded_docs`. Null ids are kept.

    A small id set is broadcast. For a large one, a single-hash Bloom filter is broadcast instead: rows that miss the
    filter are kept without a shuffle, and only possible matches are shuffled for an exact anti join.
    """
    excluded_ids, id_count = materialize_with_metric(
        excluded_docs.select("doc_id").dropna(), count("*")
    )
    if id_count <= MAX_BROADCAST_IDS:
        return docs.join(broadcast(excluded_ids), "doc_id", "left_anti").select(
            docs["*"]
        )

    num_blocks = min(
        math.ceil(id_count * _BITS_PER_ID / _BLOCK_BITS), MAX_FILTER_BLOCKS
    )
    bit_index = pmod(
        xxhash64(col("doc_id").cast(docs.schema["doc_id"].dataType)),
        num_blocks * _BLOCK_BITS,
    )
    block = floor(bit_index / _BLOCK_BITS).alias("block")
    bit = (bit_index % _BLOCK_BITS).alias("bit")
    bitmaps = materialize(
        excluded_ids.select(block, bit)
        .groupBy("block")
        .agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    docs_with_bitmaps = docs.select(
        struct("*").alias("row"), "doc_id", block, bit
    ).join(broadcast(bitmaps), "block", "left")
    is_possible_match = expr(
        "bit_get(int(conv(hex(substring(bitmap, bit div 8 + 1, 1)), 16, 10)), bit % 8) <=> 1"
    )
    false_positives = docs_with_bitmaps.filter(is_possible_match).join(
        excluded_ids, "doc_id", "left_anti"
    )
    return (
        docs_with_bitmaps.filter(~is_possible_match)
        .unionByName(false_positives)
        .select("row.*")
    )
