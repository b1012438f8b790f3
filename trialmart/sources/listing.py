"""List and read large numbers of small files without collecting the listing on the driver.

Spark's file sources hold the entire listing in driver memory and silently skip empty files. This module
lists folders on the executors, one level at a time, and returns the listing as a regular DataFrame.
"""

from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import cache
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
)

from trialmart.sources import files

_LISTING_SCHEMA = "system STRING, path STRING, file_name STRING, size BIGINT"
_ENTRIES_PER_BATCH = 10_000


def _list_entries(folders_df: DataFrame, pattern: str, *, of_files: bool) -> DataFrame:
    """List each folder's direct children that match a glob pattern: files if `of_files`, otherwise subfolders."""

    def list_folder(uri: str, path: str) -> Iterator[tuple]:
        for entry in FileSystem.from_uri(uri)[0].get_file_info(FileSelector(path)):
            name = entry.base_name
            if (
                entry.is_file == of_files
                and fnmatchcase(name, pattern)
                and not name.startswith(("_", "."))
            ):
                yield uri, entry.path, name, entry.size or 0

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = (
                entry
                for folder in batch.to_pylist()
                for entry in list_folder(folder["system"], folder["path"])
            )
            while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield pa.record_batch(
                    list(map(pa.array, zip(*chunk))),
                    names=["system", "path", "file_name", "size"],
                )

    return folders_df.mapInArrow(list_folders, _LISTING_SCHEMA)


def executors_can_list(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow, which the executors use to list and read files, supports the folder's file system."""
    try:
        FileSystem.from_uri(files.to_arrow_uri(spark, folder))
    except (pa.ArrowException, OSError):
        return False
    return True


def list_files(spark: SparkSession, folder: str, *patterns: str) -> DataFrame:
    """Return the `system`, `path`, `file_name` and `size` of files under a folder that match one glob per level.

    Empty files are included. As in Spark, names starting with `_` or `.` are ignored. Each folder is listed by
    a single task, so use subfolders for more than a few million files.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    uri = files.to_arrow_uri(spark, folder)
    root_columns = lit(uri).alias("system"), lit(FileSystem.from_uri(uri)[1]).alias(
        "path"
    )
    folders_df = spark.range(0, 1, numPartitions=1).select(*root_columns)
    for pattern in patterns[:-1]:
        folders_df = _list_entries(folders_df, pattern, of_files=False).repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return _list_entries(folders_df, patterns[-1], of_files=True)


def read_file_content() -> Column:
    """Return a column with each listed file's bytes. Filters apply first, so excluded files are never opened."""

    @arrow_udf("binary")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        get_filesystem = cache(FileSystem.from_uri)
        for uris, paths in batches:
            for uri, path in zip(uris.to_pylist(), paths.to_pylist()):
                with get_filesystem(uri)[0].open_input_stream(
                    path, compression=None
                ) as stream:
                    yield pa.array([stream.read()], pa.binary())

    return read("system", "path")


def extract_file_name(uri: Column) -> Column:
    """Extract the URL-decoded file name from a URI reported by Spark's file sources."""
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))


def scan_files(spark: SparkSession, folder: str, *patterns: str) -> DataFrame:
    """Read the `file_name`, `size` and `content` of matching files with Spark, for storage Arrow cannot access."""
    scan_df = spark.read.load(
        "/".join([folder, *patterns[:-1]]),
        format="binaryFile",
        pathGlobFilter=patterns[-1],
    )
    file_name = extract_file_name(col("_metadata.file_path")).alias("file_name")
    non_empty_df = scan_df.select(file_name, col("length").alias("size"), "content")
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(scan_df.inputFiles(), pa.string())})
    )
    empty_df = listing_df.select(extract_file_name(col("uri")).alias("file_name")).join(
        non_empty_df, "file_name", "left_anti"
    )
    return non_empty_df.union(empty_df.select("file_name", lit(0), lit(b"")))
