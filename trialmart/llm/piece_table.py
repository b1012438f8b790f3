"""Piece tables as Spark columns (Crowley, 1998): a text is a list of descriptors over immutable buffers.

A descriptor holds a `buffer` index into an array of binary values, and a `start` offset and `length` in bytes.
Splitting and reordering a text change only the descriptors, so their cost is independent of the text length.
"""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    get,
    lit,
    struct,
    substring,
    transform,
)


def make_descriptor(
    buffer: Column | int, start: Column | int, length: Column | int
) -> Column:
    return struct(
        lit(buffer).alias("buffer"),
        lit(start).alias("start"),
        lit(length).alias("length"),
    )


def split(piece: Column, offsets: Sequence[Column]) -> list[Column]:
    """Split a descriptor at ascending byte offsets relative to its start."""
    bounds = [lit(0), *offsets, piece["length"]]
    return [
        make_descriptor(piece["buffer"], piece["start"] + low, high - low)
        for low, high in zip(bounds, bounds[1:])
    ]


def permute(pieces: Column, order: Sequence[int]) -> Column:
    """Reorder a piece table so that position `i` holds the descriptor at index `order[i]`."""
    return array(*(get(pieces, index) for index in order))


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of a permutation."""
    return sorted(range(len(order)), key=order.__getitem__)


def content(buffers: Column, piece: Column) -> Column:
    """Return the bytes referenced by a descriptor."""
    return substring(buffers[piece["buffer"]], piece["start"] + 1, piece["length"])


def render(buffers: Column, pieces: Column) -> Column:
    """Return the text of a piece table. Each piece must start and end on a character boundary."""
    return array_join(
        transform(pieces, lambda piece: content(buffers, piece).cast("string")), ""
    )


def sha256(buffers: Column, pieces: Column) -> Column:
    """Return the hex SHA-256 digest of a piece table's text, hashing pieces incrementally without concatenation."""

    # Use a UDF because Spark's built-in hash functions cannot hash incrementally.
    @arrow_udf("string")
    def hash_pieces(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for buffer_lists, tables in batches:
            digests = []
            for row_buffers, table in zip(buffer_lists, tables.to_pylist()):
                views = [buffer.as_buffer() for buffer in row_buffers.values]
                hasher = hashlib.sha256()
                for piece in table:
                    hasher.update(
                        views[piece["buffer"]].slice(piece["start"], piece["length"])
                    )
                digests.append(hasher.hexdigest())
            yield pa.array(digests, pa.string())

    return hash_pieces(buffers, pieces)
