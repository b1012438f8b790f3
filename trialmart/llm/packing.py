"""Best-fit packing of documents into training sequences, splitting only oversized documents (Ding et al., 2024).

Sequential best fit places one piece at a time. This implementation places pieces in parallel over a few passes:

1. Open new sequences, using a lower bound on the number still needed.
2. Range-sort the pending pieces and the gaps (free space) of the open sequences together, largest first.
3. Sweep in that order, matching each piece to the smallest free gap that fits it. When several pieces
   compete for a gap, the first in rank gets it and the others take the next larger ones.
4. Subtract the placed pieces from their gaps, and repeat with the unmatched pieces.

The passes operate on lengths only. The driver collects just their histogram, at most `2 * capacity` rows.
"""

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from trialmart.llm.arrays import build_list_array, counts_to_offsets
from trialmart.llm.tokens import ID_TYPE, Encoder
from trialmart.llm.workers import Columns, map_batches
from trialmart.operators.ordering import with_row_numbers, with_running_total
from trialmart.sources.scratch import materialize

_PIECE_SCHEMA = "piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
_GAP, _WAITING = 1, -1


def split_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split it into pieces of `capacity` tokens plus any remainder."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    end_token = np.array([end_id], ID_TYPE)

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        piece_metadata, piece_tokens = [], []
        for row, ids in enumerate(broadcast_encoder.value.encode(batch["text"])):
            ids = np.concatenate([ids, end_token])
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                piece = ids[start : start + capacity]
                piece_metadata.append(
                    (row, piece_index, start, len(piece), zlib.crc32(piece))
                )
                if with_ids:
                    piece_tokens.append(piece)
        rows, piece_indices, starts, lengths, checksums = np.array(piece_metadata).T
        columns = {
            "piece": piece_indices,
            "start": starts,
            "length": lengths,
            "ids_crc32": checksums,
        }
        if with_ids:
            columns["ids"] = build_list_array(
                counts_to_offsets(lengths),
                np.concatenate(piece_tokens).astype(np.int32),
            )
        yield {"doc_id": batch["doc_id"].take(rows), **columns}

    piece_schema = f"{_PIECE_SCHEMA}, ids ARRAY<INT>" if with_ids else _PIECE_SCHEMA
    return map_batches(
        docs.select("doc_id", "text"), split_batch, piece_schema, keep=["doc_id"]
    )


def _estimate_min_new_sequences(
    piece_counts: np.ndarray, gap_counts: np.ndarray
) -> int:
    """Return a lower bound on the number of new sequences needed, given the piece and gap counts by size.

    Pieces of at least a given size only fit gaps of at least that size, which must accommodate both their total
    token count and their piece count (based on Martello and Toth, 1990).
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    excess_tokens, pieces_at_least, gaps_at_least = (
        np.cumsum(x[::-1])[::-1]
        for x in ((piece_counts - gap_counts) * sizes, piece_counts, gap_counts)
    )
    count_bounds = (
        -((gaps_at_least[s::s].sum() - pieces_at_least[s]) // (capacity // s))
        for s in np.flatnonzero(piece_counts)
    )
    return int(max(0, -(-excess_tokens.max() // capacity), *count_bounds))


def _assign_stack_levels(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Assign a stack `level` to each gap and pending piece (`side`, `id`, `size`), given their counts by size.

    In descending size order, gaps push slots (`seats`) and pieces pop them, so a running total gives the stack
    `height` at every row. The counts give the minimum height reached after each size; slots below it are never
    used. Each gap emits rows only for its top slot and its used slots, so the row count at most doubles.
    """
    # A gap that fits n of the longest pending pieces can safely accept any n pieces in one pass.
    max_piece_size = np.flatnonzero(piece_counts)[-1]
    slots_by_size = np.maximum(np.arange(len(gap_counts)) // max_piece_size, 1)
    min_height_by_size = np.minimum.accumulate(
        np.cumsum((gap_counts * slots_by_size - piece_counts)[::-1])[::-1]
    )
    min_height = from_json(lit(str(min_height_by_size.tolist())), "ARRAY<BIGINT>")[
        col("size")
    ]

    is_gap = col("side") == _GAP
    height = col("height")
    with_slots = state.withColumn(
        "seats",
        when(is_gap, expr(f"greatest(size div {max_piece_size}, 1)")).otherwise(-1),
    )
    with_height = with_running_total(
        with_slots, [desc("size"), desc("side"), "id"], "seats", "height"
    )
    gap_levels = sequence(
        least(greatest(height - col("seats"), min_height) + 1, height), height
    )
    return with_height.withColumn(
        "level", explode(when(is_gap, gap_levels).otherwise(array(height + 1)))
    )


def _match(swept: DataFrame) -> DataFrame:
    """Set `sequence_id` to the gap's own id, or for a piece to that of the preceding slot on its level, if any.

    Each (size, side) group crosses a level at most once, so a window partition has at most `2 * capacity` rows.
    """
    is_gap = col("side") == _GAP
    level_window = Window.partitionBy("level").orderBy(desc("size"), desc("side"))
    matched = swept.withColumn(
        "sequence_id", when(is_gap, col("id")).otherwise(lag("id").over(level_window))
    )
    return matched.filter("level >= height").select("side", "id", "size", "sequence_id")


def _apply_placements(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign an `offset` to matched pieces and shrink their gaps. Each unmatched piece gets its own partition key."""
    is_gap = col("side") == _GAP
    is_unmatched = col("sequence_id").isNull()
    sequence_window = Window.partitionBy(coalesce("sequence_id", -col("id"))).orderBy(
        desc("side"), desc("size"), "id"
    )
    free_space = F.sum(col("side") * col("size"))
    free_space_before = free_space.over(
        sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_space = free_space.over(
        sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return matched.select(
        "side",
        "id",
        when(is_gap, remaining_space).otherwise(col("size")).alias("size"),
        "sequence_id",
        when(~is_gap & ~is_unmatched, capacity - free_space_before).alias("offset"),
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack `pieces` (unique positive `id`, `size` from 1 to `capacity`) and return `id`, `sequence_id` and `offset`.

    Every pass places the longest pending piece, so the loop terminates, typically in fewer than ten passes.
    """
    spark = pieces.sparkSession
    state = pieces.select(lit(_WAITING).alias("side"), "id", col("size").cast("long"))
    placements = [spark.range(0).selectExpr("id", "id AS sequence_id", "id AS offset")]
    num_sequences = 0
    while True:
        counts = {side: np.zeros(capacity + 1, np.int64) for side in (_WAITING, _GAP)}
        for side, size, count in state.groupBy("side", "size").count().collect():
            counts[side][size] = count
        pending_sizes = np.flatnonzero(counts[_WAITING]).tolist()
        if not pending_sizes:
            return reduce(DataFrame.union, placements)

        num_new_sequences = _estimate_min_new_sequences(counts[_WAITING], counts[_GAP])
        new_gaps = spark.range(num_sequences, num_sequences + num_new_sequences).select(
            lit(_GAP), "id", lit(capacity)
        )
        num_sequences += num_new_sequences
        counts[_GAP][capacity] += num_new_sequences
        candidates = state.filter(col("size") >= pending_sizes[0]).union(new_gaps)
        pass_result = materialize(
            _apply_placements(
                _match(
                    _assign_stack_levels(candidates, counts[_WAITING], counts[_GAP])
                ),
                capacity,
            )
        )
        placements.append(
            pass_result.filter("offset IS NOT NULL").select(
                "id", "sequence_id", "offset"
            )
        )
        state = pass_result.filter("offset IS NULL").select("side", "id", "size")


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Pack `docs` (`doc_id`, `text`) into sequences of at most `capacity` tokens, returning one row per piece.

    The output columns are `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, `ids_crc32`
    (checksum of the token ids as little-endian 32-bit integers), `ids` (only if `with_ids` is set), `sequence_id`
    (contiguous from 0) and `offset` (contiguous from 0 within each sequence).

    A null or empty text is encoded as the single token `end_id`. Every row is treated as a document, even if its id
    is null or duplicated. Pieces of equal length are ordered by document id.
    """
    pieces = materialize(split_into_pieces(docs, encoder, capacity, end_id, with_ids))
    numbered_pieces = with_row_numbers(
        pieces, ["doc_id", "piece", "length", "ids_crc32"], "id"
    )
    placements = pack_best_fit(
        numbered_pieces.select("id", col("length").alias("size")), capacity
    )
    return numbered_pieces.join(placements, "id").drop("id")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces packed `with_ids` into one row per sequence: `sequence_id`, `ids`, `doc_ids`, `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
