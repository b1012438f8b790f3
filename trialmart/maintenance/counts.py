"""Row and null counts for job reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, explode, inline, lit, struct

from trialmart.functions.ratios import total
from trialmart.operators.rows import union_all


def count_rows_by_table(**snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per `table_name`, with a row count column for each named snapshot. Empty tables count as 0."""
    tagged_dfs = [
        df.select(lit(table).alias("table_name"), lit(1).alias(snapshot))
        for snapshot, tables in snapshots.items()
        for table, df in tables.items()
    ]
    table_names = sorted({table for tables in snapshots.values() for table in tables})
    single_row_df = tagged_dfs[0].sparkSession.range(0, 1, numPartitions=1)
    table_names_df = single_row_df.select(explode(lit(table_names)).alias("table_name"))
    return (
        union_all([table_names_df, *tagged_dfs])
        .groupBy("table_name")
        .agg(*(total(snapshot).alias(snapshot) for snapshot in snapshots))
    )


def with_rows_deleted(counts: DataFrame) -> DataFrame:
    """Add `rows_deleted`, the difference between each table's `rows_before` and `rows_after`."""
    return counts.selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, 1-based position, type, table `row_count` and `null_count`."""
    column_profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(df[name].isNull()).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_profiles).alias("columns")).select(inline("columns"))
