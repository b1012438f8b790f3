"""Distributed row numbers and running totals for data too large to sort in one task.

A window function processes each window partition in a single task. Here the rows are instead split into
sorted range partitions of about equal size; each is processed independently and then offset by the totals
of the preceding ones. There are at most `spark.sql.shuffle.partitions` partitions, and only one subtotal
per partition is ever collected or broadcast.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from trialmart.operators.joins import lookup_join
from trialmart.operators.rows import explode_with_position
from trialmart.sources.scratch import materialize_with_metric

PARTITION_ID_COLUMN = "_slice"
PARTITION_ROW_COLUMN = "_place"


class SortedPartitions(NamedTuple):
    """Sorted, range-partitioned rows and their partition count.

    `PARTITION_ID_COLUMN` increases with the sort order, and `PARTITION_ROW_COLUMN` counts from 1 in each partition.
    """

    rows: DataFrame
    slice_count: int

    def one_per_task(self) -> DataFrame:
        """Repartition by partition id for windowing. Hash partitioning would put several ids in the same task."""
        return self.rows.repartitionById(self.slice_count, PARTITION_ID_COLUMN)


def _row_number_in_partition() -> Column:
    # The lower 33 bits of this id are the row's number within its partition.
    return monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], drop_columns: Sequence[str] = ()
) -> SortedPartitions:
    """Range-partition and sort by `order_by`, then drop the sort-only `drop_columns`.

    The range bounds are sampled, so the result is materialized: every later step and every retried
    task must see the same partitioning.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = sorted_df.withColumns(
        {
            PARTITION_ID_COLUMN: spark_partition_id(),
            PARTITION_ROW_COLUMN: _row_number_in_partition(),
        }
    ).drop(*drop_columns)
    return SortedPartitions(
        *materialize_with_metric(
            numbered, coalesce(F.max(PARTITION_ID_COLUMN), lit(0)) + 1
        )
    )


def _sum_preceding_partitions(subtotals: Mapping[int, int]) -> Column:
    offsets, running_total = [], 0
    for partition_id in range(max(subtotals, default=0) + 1):
        offsets.append(running_total)
        running_total += subtotals.get(partition_id, 0)
    return from_json(lit(json.dumps(offsets)), "ARRAY<BIGINT>")[
        col(PARTITION_ID_COLUMN)
    ]


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers from 1. `order_by` must have no ties. `drop_columns` are never materialized."""
    partitioned = range_partition_and_sort(df, order_by, drop_columns).rows
    partition_sizes = dict(partitioned.groupBy(PARTITION_ID_COLUMN).count().collect())
    return partitioned.withColumn(
        output_column,
        _sum_preceding_partitions(partition_sizes) + col(PARTITION_ROW_COLUMN),
    ).drop(PARTITION_ID_COLUMN, PARTITION_ROW_COLUMN)


def explode_with_row_numbers(
    df: DataFrame, key: str, array_column: str, size_column: str, output_column: str
) -> DataFrame:
    """Explode `array_column` and number each `entry` in order of the unique `key` and its array position.

    `size_column` must hold the array length. Range bounds are computed from keys and sizes alone and then used to
    partition the arrays, which are shuffled once and never joined or materialized.
    """
    partitioned_keys = range_partition_and_sort(df.select(key, size_column), [key]).rows
    min_key_json = to_json(struct(F.min(key).alias("key")))
    partition_stats = sorted(
        partitioned_keys.groupBy(PARTITION_ID_COLUMN)
        .agg(min_key_json, F.sum(size_column))
        .collect()
    )
    key_type = df.schema[key].dataType.simpleString()
    lower_bounds = from_json(
        lit(f"[{','.join(row[1] for row in partition_stats)}]"),
        f"ARRAY<STRUCT<key: {key_type}>>",
    )["key"]

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, index + step) <= col(key), index + step
        ).otherwise(index)

    steps = [2**power for power in range(len(partition_stats).bit_length(), -1, -1)]
    partitions = SortedPartitions(
        df.withColumn(
            PARTITION_ID_COLUMN, aggregate(lit(steps), lit(0), binary_search_step)
        ),
        max(len(partition_stats), 1),
    )
    exploded = explode_with_position(
        partitions.one_per_task().sortWithinPartitions(key),
        array_column,
        PARTITION_ID_COLUMN,
        *df.drop(array_column).columns,
    )
    partition_offset = _sum_preceding_partitions(
        {partition_id: row[2] for partition_id, row in enumerate(partition_stats)}
    )
    return exploded.withColumn(
        output_column, partition_offset + _row_number_in_partition()
    ).drop(PARTITION_ID_COLUMN)


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    count_column: str,
    output_column: str,
) -> DataFrame:
    """Add the running total of `count_column`, including the current row. `order_by` must have no ties."""
    partitions = range_partition_and_sort(df, order_by)
    partition_offset = _sum_preceding_partitions(
        dict(partitions.rows.groupBy(PARTITION_ID_COLUMN).sum(count_column).collect())
    )
    local_total = F.sum(count_column).over(
        running_window([PARTITION_ID_COLUMN], PARTITION_ROW_COLUMN)
    )
    return (
        partitions.one_per_task()
        .withColumn(output_column, partition_offset + local_total)
        .drop(PARTITION_ID_COLUMN, PARTITION_ROW_COLUMN)
    )


def with_running_totals_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """Add a per-key running total for each named amount. Hot keys are spread across partitions.

    Amounts must not be null, and `order_by` must have no ties within a key.
    """
    partitions = range_partition_and_sort(df, [*keys, *order_by])
    subtotals = partitions.rows.groupBy(PARTITION_ID_COLUMN, *keys).agg(
        *(F.sum(value).alias(name) for name, value in amounts.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_columns = [
        F.sum(name).over(preceding_window).alias(f"_before_{name}") for name in amounts
    ]
    # Only the first key in a partition can have rows in earlier partitions.
    offsets = subtotals.select(PARTITION_ID_COLUMN, *keys, *offset_columns).dropna(
        subset=[f"_before_{name}" for name in amounts]
    )

    local_window = running_window([PARTITION_ID_COLUMN, *keys], PARTITION_ROW_COLUMN)
    running_totals = [
        (F.sum(value).over(local_window) + coalesce(f"_before_{name}", lit(0))).alias(
            name
        )
        for name, value in amounts.items()
    ]
    return lookup_join(
        partitions.one_per_task(),
        broadcast(offsets),
        [PARTITION_ID_COLUMN, *keys],
        "left",
    ).select(*df.columns, *running_totals)


def running_window(keys: Sequence[str], order_by: Column | str) -> WindowSpec:
    """Return a standard cumulative window, for partitions whose size is known to be bounded."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
