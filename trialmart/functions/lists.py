"""Array helpers for data in which a null array is treated as empty."""

from collections.abc import Callable

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    zip_with,
)


def coalesce_empty(items: Column | str) -> Column:
    """Return the array, or an empty array if it is null."""
    return coalesce(items, array())


def size_or_zero(items: Column | str) -> Column:
    """Return the array length, including null elements, or 0 if the array is null."""
    return coalesce(array_size(items), lit(0))


def map_adjacent_pairs(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to each pair of adjacent elements."""
    pair_count = greatest(array_size(items) - 1, lit(0))
    return zip_with(F.slice(items, 1, pair_count), F.slice(items, 2, pair_count), func)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row however often `func` references it."""
    return transform(array(value), func)[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a numeric array. Each pass doubles the summed range (Hillis-Steele scan)."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return evaluate_once(numbers, scan)
