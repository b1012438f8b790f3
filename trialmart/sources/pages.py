"""Read and write folders of page files. A page is a `page_NNNN.json` file containing one JSON array of studies.

The library represents pages as `(file_name, body)` rows, whether they come from a folder or from an
archive table with one row per file. Pages are small, so one row per page distributes work evenly.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    format_string,
    split,
    try_validate_utf8,
)

from trialmart.functions.ratios import total
from trialmart.sources import files
from trialmart.sources.listing import (
    executors_can_list,
    read_file_content,
    extract_file_name,
    list_files,
    scan_files,
)
from trialmart.sources.scratch import materialize, scratch_folder
from trialmart.sources.tables import (
    UNLIMITED_FILE_AGE_OPTIONS,
    read_table,
    repartition_small_scan,
)

PAGE_SIZE = 1000

# Subfolder that jobs publish pages to.
PUBLISHED_PAGES_FOLDER = "page_files"

BYTES_PER_TASK = 128 * 2**20

# Opening a file takes about as long as parsing this many bytes.
_FILE_OPEN_COST_BYTES = 2**17

_PAGE_GLOB = "page_*.json"
_PAGE_NAME_REGEX = r"\Apage_[^/]*\.json\z"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def page_file_name(page_no: Column) -> Column:
    return format_string("page_%04d.json", page_no)


def filter_page_files(archive_df: DataFrame) -> DataFrame:
    """Return the `(file_name, body)` rows of an archive table that match the page file name pattern."""
    return archive_df.filter(col("file_name").rlike(_PAGE_NAME_REGEX)).select(
        "file_name", "body"
    )


def list_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name` and `size` of the pages currently in a folder, or in its published subfolder if present.

    Listing runs on the executors when possible; see `list_files`. For large page counts, land the files in subfolders
    under globally unique names: a glob such as `pages/*` is listed in parallel.
    """
    base_path, *subfolder_globs = re.split(
        r"/(?=[^/]*\*)", folder.rstrip("/") or "/", maxsplit=1
    )
    if not subfolder_globs and files.exists(
        spark, f"{base_path}/{PUBLISHED_PAGES_FOLDER}"
    ):
        base_path = f"{base_path}/{PUBLISHED_PAGES_FOLDER}"
    patterns = "/".join([*subfolder_globs, _PAGE_GLOB]).split("/")
    if not executors_can_list(spark, base_path):
        return scan_files(spark, base_path, *patterns)
    return materialize(list_files(spark, base_path, *patterns))


def _decode_utf8(content: Column) -> Column:
    return try_validate_utf8(content.cast("string"))


def read_listed_pages(listing_df: DataFrame) -> DataFrame:
    """Read the listed pages, including empty ones, in tasks of about `BYTES_PER_TASK`. Non-UTF-8 bodies are null."""
    if "content" not in listing_df.columns:
        (cost_bytes,) = listing_df.agg(
            total(col("size") + _FILE_OPEN_COST_BYTES)
        ).first()
        num_partitions = max(
            math.ceil(cost_bytes / BYTES_PER_TASK),
            listing_df.sparkSession.sparkContext.defaultParallelism,
        )
        listing_df = listing_df.repartition(num_partitions, "path").withColumn(
            "content", read_file_content()
        )
    return listing_df.withColumn("body", _decode_utf8(col("content"))).drop(
        "system", "path", "size", "content"
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List and read all pages in a folder. Filtering on `file_name` avoids opening the excluded files."""
    return read_listed_pages(list_pages(spark, folder))


def read_empty_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte pages in a folder, which the streaming source silently skips."""
    return (
        list_pages(spark, folder)
        .filter("size = 0")
        .selectExpr("file_name", "'' AS body")
    )


def read_page_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the pages in each direct subfolder of `root`, adding the subfolder's name as `folder_name`."""
    listing_df = materialize(list_files(spark, root, "*", _PAGE_GLOB))
    return read_listed_pages(
        listing_df.withColumn("folder_name", element_at(split("path", "/"), -2))
    )


def stream_pages(spark: SparkSession, folder: str, pages_per_batch: int) -> DataFrame:
    """Stream non-empty pages as they arrive in a folder. Files must be added atomically, by rename."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
    )
    stream_df = reader.load(
        folder, pathGlobFilter=_PAGE_GLOB, maxFilesPerTrigger=pages_per_batch
    )
    file_name = extract_file_name(col("_metadata.file_path")).alias("file_name")
    return stream_df.select(file_name, _decode_utf8(col("content")).alias("body"))


def write_pages(pages_df: DataFrame, folder: str) -> int:
    """Write the rows that match the page file name pattern as files in a folder and return the file count."""
    return files.write_text_files(
        filter_page_files(pages_df).withColumnRenamed("file_name", "path"), folder
    )


def read_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages from the `page_files` archive table in `data_dir`."""
    return repartition_small_scan(
        filter_page_files(read_table(spark, data_dir, "page_files")), "file_name"
    )


@contextmanager
def unpacked_page_archive(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Unpack the archive table into a landing folder in scratch space, yield its path, and delete it on exit."""
    with scratch_folder(spark, "pages") as folder:
        write_pages(read_table(spark, data_dir, "page_files"), folder)
        yield folder
