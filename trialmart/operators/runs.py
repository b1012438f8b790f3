"""Group ordered rows into runs of consecutive equal values (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    struct,
)

from trialmart.operators.joins import lookup_join
from trialmart.operators.ordering import (
    PARTITION_ROW_COLUMN,
    PARTITION_ID_COLUMN,
    range_partition_and_sort,
)


def number_runs(
    df: DataFrame, key: str, order_by: list[str], value_column: str, output_column: str
) -> DataFrame:
    """Number each key's runs of consecutive equal values from 1, using null-safe equality.

    Runs are detected within sorted range partitions and then merged across partition boundaries,
    so a hot key is never processed by a single task.
    """
    partitioned = (
        range_partition_and_sort(df, [key, *order_by])
        .one_per_task()
        .withColumn("_value", struct(value_column))
    )
    local_window = Window.partitionBy(PARTITION_ID_COLUMN, key).orderBy(
        PARTITION_ROW_COLUMN
    )
    is_run_start = ~col("_value").eqNullSafe(lag("_value").over(local_window))
    local_runs = partitioned.withColumn("_opens", is_run_start).withColumn(
        "_run", count_if("_opens").over(local_window)
    )

    partition_stats = local_runs.groupBy(PARTITION_ID_COLUMN, key).agg(
        F.max("_run").alias("_runs"),
        min_by("_value", PARTITION_ROW_COLUMN).alias("_head"),
        max_by("_value", PARTITION_ROW_COLUMN).alias("_tail"),
    )
    cross_partition_window = Window.partitionBy(key).orderBy(PARTITION_ID_COLUMN)
    continues_previous_run = col("_head").eqNullSafe(
        lag("_tail").over(cross_partition_window)
    )
    offsets = (
        partition_stats.withColumn(
            "_new_runs", col("_runs") - continues_previous_run.cast("int")
        )
        .select(
            PARTITION_ID_COLUMN,
            key,
            (F.sum("_new_runs").over(cross_partition_window) - col("_runs")).alias(
                "_shift"
            ),
        )
        .filter(col("_shift") > 0)
    )
    # Only the first key in a partition can need an offset, so at most one row per partition is broadcast.
    with_offsets = lookup_join(
        local_runs, broadcast(offsets), [PARTITION_ID_COLUMN, key], "left"
    )
    return with_offsets.select(
        *df.columns, (col("_run") + coalesce("_shift", lit(0))).alias(output_column)
    )
