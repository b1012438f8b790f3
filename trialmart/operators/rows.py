"""Helpers for reshaping DataFrames and selecting rows per key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    max_by,
    min_by,
    posexplode_outer,
    row_number,
    struct,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_column_evaluated_once(
    df: DataFrame, output_column: str, expression: Column
) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    With a plain projection, the optimizer inlines the expression into every filter that references it.
    """
    return df.select("*", explode(array(expression)).alias(output_column))


def explode_with_position(
    df: DataFrame, array_column: Column | str, *keep_columns: Column | str
) -> DataFrame:
    """Return one row per array element, with `keep_columns`, the 1-based `position` and the element as `entry`."""
    # A non-outer explode makes the optimizer add a size filter that would evaluate the array two more times.
    exploded = df.select(
        *keep_columns, posexplode_outer(array_column).alias("position", "entry")
    )
    return exploded.filter(col("position").isNotNull()).withColumn(
        "position", col("position") + 1
    )


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: Callable[[Column, str], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), order_by).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` for each key. Each map task shuffles only one row per key."""
    return _select_one_per_key(df, keys, order_by, min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` for each key. Each map task shuffles only one row per key."""
    return _select_one_per_key(df, keys, order_by, max_by)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows for each key, numbered from 1 in `rank_column`.

    For `n` up to 1,000, Spark also applies the limit before the shuffle, so each map task shuffles at
    most `n` rows for a hot key.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= n)
