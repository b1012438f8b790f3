"""Cluster the tables by their lookup columns, so that filters on those columns can skip whole files."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from trialmart.concurrency import run_concurrently
from trialmart.operators.ordering import with_row_numbers
from trialmart.operators.rows import union_all
from trialmart.sources.scratch import scratch_scope
from trialmart.sources.store import Draft, Store
from trialmart.sources.tables import Tables

FILE_RANGES_TABLE = "file_ranges"
VALUE_RANGES_TABLE = "value_ranges"
ROWS_PER_FILE = 50_000
LOOKUP_COLUMNS = {
    "trials": "start_date",
    "sponsors": "sponsor_id",
    "conditions": "condition_id",
    "locations": "country",
    "trial_sponsors": "nct_id",
    "trial_conditions": "nct_id",
}


def _write_sorted_files(
    draft: Draft, table: str, rows: DataFrame, column: str, rows_per_file: int
) -> DataFrame:
    """Write sorted, full files, a contiguous range per task. Read them back and return row counts per value and file."""
    # The hash tie-breaker lets a heavily skewed value be split across several partitions.
    numbered = with_row_numbers(
        rows, [asc_nulls_last(column), xxhash64(*rows.columns)], "_number"
    )
    file_count = max(math.ceil(numbered.count() / rows_per_file), 1)
    files_per_task = math.ceil(
        file_count / int(draft.spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_id = expr(f"int((_number - 1) div {rows_per_file * files_per_task:d})")
    sorted_df = numbered.repartitionById(
        math.ceil(file_count / files_per_task), partition_id
    ).sortWithinPartitions("_number")
    folder = draft.new_folder(table)
    sorted_df.drop("_number").write.option("maxRecordsPerFile", rows_per_file).parquet(
        folder
    )

    # Spark's output file names encode the task number and the file's index within that task.
    task_no, file_index = (
        regexp_extract("file_name", r"part-(\d+)-.*-c(\d+)\.", n).cast("int")
        for n in (1, 2)
    )
    written = draft.spark.read.schema(rows.schema).parquet(folder)
    return (
        written.select(col(column).alias("value"), "_metadata.file_name")
        .groupBy("value", "file_name")
        .agg(count("*").alias("rows"))
        .withColumns(
            {
                "table_name": lit(table),
                "file_no": task_no * files_per_task + file_index + 1,
            }
        )
    )


def _summarize_file_ranges(placed: DataFrame) -> DataFrame:
    max_value = when(count("value") == count("*"), F.max("value"))
    return placed.groupBy("table_name", "file_no", "file_name").agg(
        F.sum("rows").alias("row_count"),
        F.min("value").cast("string").alias("lowest_value"),
        max_value.cast("string").alias("highest_value"),
    )


def _summarize_value_ranges(placed: DataFrame) -> DataFrame:
    return placed.groupBy(
        "table_name", col("value").cast("string").alias("lookup_value")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.min("file_no").alias("first_file"),
        F.max("file_no").alias("last_file"),
    )


def cluster_tables(
    tables: Tables,
    store: Store,
    lookup_columns: Mapping[str, str] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Overwrite a store with sorted copies of the six tables, nulls last.

    Tables missing from `lookup_columns` default to `LOOKUP_COLUMNS`. Every file except a table's last is full, and
    the `file_ranges` table records each file's row count and min/max values. Returns the `value_ranges` table:
    each lookup value with its row count and the first and last file that contain it.
    """
    if rows_per_file < 1:
        raise ValueError("a file holds at least one row")
    if store.recover().marks:
        raise ValueError(
            f"{store.root} belongs to a job that keeps its progress there; choose another folder"
        )
    draft = store.draft(empty=True)
    sort_columns = LOOKUP_COLUMNS | dict(lookup_columns or {})
    jobs = [
        partial(_write_sorted_files, draft, name, df, sort_columns[name], rows_per_file)
        for name, df in tables.items()
    ]
    with scratch_scope(store.spark):
        file_stats = run_concurrently(store.spark, jobs)
    draft.replace(FILE_RANGES_TABLE, union_all(map(_summarize_file_ranges, file_stats)))
    draft.replace(
        VALUE_RANGES_TABLE, union_all(map(_summarize_value_ranges, file_stats))
    )
    return draft.commit().read(VALUE_RANGES_TABLE)
