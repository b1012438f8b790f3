"""Helpers for running the library's array code in Spark's Python workers."""

import os
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

_BYTES_PER_BATCH = 4 * 2**20


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


@lru_cache(maxsize=1)
def _add_library_archive(context: SparkContext) -> None:
    # Spark serves this directory to all executors, including those added later, and deletes it on shutdown.
    path = os.path.join(
        SparkFiles.getRootDirectory(), f"trialmart-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(path, "x", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files("trialmart"), "trialmart")
    context.addPyFile(path)


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per SparkContext, so it does not need to be installed there."""
    _add_library_archive(spark.sparkContext)


def _rebatch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches of about `_BYTES_PER_BATCH` at most, whatever the session's batch size."""
    for batch in filter(len, batches):
        rows_per_batch = max(len(batch) * _BYTES_PER_BATCH // max(batch.nbytes, 1), 1)
        yield from (
            batch[start : start + rows_per_batch]
            for start in range(0, len(batch), rows_per_batch)
        )


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `work` to each partition's batches. It yields any number of name-to-array mappings matching `schema`."""
    ship_library(rows.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(_rebatch_by_size(batches)):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
        # Workers are reused across tasks, so unused pool memory would otherwise count against the executor's limit.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[Columns]],
    added: str,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Apply `work` to each record batch. It yields any number of output batches as name-to-array mappings.

    The output schema is the `keep` columns, typed as in `rows`, followed by those in the DDL string `added`.
    Columns that `work` omits are passed through from the input batch.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for output_columns in work(batch):
                yield {**dict(zip(batch.column_names, batch.columns)), **output_columns}

    return map_partitions(
        rows,
        process_batches,
        StructType([*(rows.schema[name] for name in keep), *StructType.fromDDL(added)]),
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `work` to each cogroup with rows on both sides, producing `schema`. Group sizes must be bounded."""
    ship_library(left.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not len(left_rows) or not len(right_rows):
            return arrow_schema.empty_table()
        return pa.Table.from_pydict(
            dict(work(left_rows, right_rows)), schema=arrow_schema
        )

    # Re-alias the right side to avoid ambiguous column references when both sides derive from the same table.
    return (
        left.groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )
