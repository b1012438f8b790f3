"""Read and write CSV that round-trips through any standard reader.

Files are UTF-8 with a header. Fields containing commas, quotes or line breaks are quoted, embedded quotes are
doubled, and whitespace is not trimmed. By default, null and the empty string are both written as an empty field.
"""

import csv
import io
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    nvl,
    replace,
    when,
)
from pyspark.sql.types import StructType

from trialmart.sources import files
from trialmart.sources.metrics import write_and_measure

# Any record separator other than LF would make Spark also rewrite the line breaks inside values.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CRLF = "\r\n"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file or folder written by this module. Empty fields are read as null."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )


def write_csv_parts(df: DataFrame, folder: str) -> int:
    """Write CSV part files, whose names sort in row order, to a new folder and return the row count."""
    # Quote empty fields in single-column output; otherwise they become blank lines, which readers skip.
    empty_field = '""' if len(df.columns) == 1 else ""
    options = {**_CSV_OPTIONS, "emptyValue": empty_field, "nullValue": empty_field}
    _, row_count = write_and_measure(
        df,
        lambda observed_df: observed_df.write.options(**options).csv(folder),
        count("*"),
    )
    return row_count


def _format_csv_field(value: Column, quote_empty_text: bool) -> Column:
    text = value.cast("string")
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quotes = text.rlike(r'[",\r\n]') | (lit(quote_empty_text) & (text == ""))
    return when(needs_quotes, quoted).otherwise(nvl(text, lit("")))


def write_crlf_parts(
    df: DataFrame, folder: str, *, quote_empty_text: bool = False
) -> tuple[int, int]:
    """Like `write_csv_parts`, but with CRLF line endings. Return the row count and size in bytes, excluding headers.

    Spark's CSV writer cannot preserve line breaks inside values here, so records are formatted with column expressions
    and written as text. With `quote_empty_text`, an empty string is written as `""` and only null as an empty field.
    """
    spark = df.sparkSession
    csv.writer(header_buffer := io.StringIO(), lineterminator=_CRLF).writerow(
        df.columns
    )
    header = header_buffer.getvalue()
    record = concat_ws(
        ",",
        *(
            _format_csv_field(df[index], quote_empty_text)
            for index in range(len(df.columns))
        ),
    )
    if len(df.columns) == 1 and not quote_empty_text:
        record = nvl(nullif(record, lit("")), lit('""'))
    # Prepend the header to each file. Each task writes one file, and the ID's lower 33 bits are its row index.
    lines_df = df.select(
        concat(
            when(monotonically_increasing_id() % 2**33 == 0, header).otherwise(""),
            record,
        )
    )

    with files.TemporaryFolder(spark, folder, "_unfinished") as staging:

        def write(observed_df: DataFrame) -> None:
            observed_df.write.option("maxRecordsPerFile", 0).text(
                f"{staging}/parts", compression="none", lineSep=_CRLF
            )

        _, row_count = write_and_measure(lines_df, write, count("*"))
        sizes = {
            name: size
            for name, size in files.data_file_sizes(spark, f"{staging}/parts").items()
            if size
        }
        for name in sizes:
            files.move(
                spark,
                f"{staging}/parts/{name}",
                f"{folder}/part-{int(name.split('-')[1]):07d}.csv",
            )
    if not sizes:
        files.create_file(spark, f"{folder}/part-0000000.csv", header)
    return row_count, sum(sizes.values()) - len(sizes) * len(header.encode())


def write_csv_file(df: DataFrame, path: str, *, crlf: bool = False) -> int:
    """Write a small result, such as an aggregated report, to a single file in row order and return the row count.

    An existing file is replaced only after the new one is fully written.
    """
    spark = df.sparkSession
    # `coalesce` merges partitions by locality rather than in order, so record the row order first and then restore it.
    indexed_df = df.withColumn("_order", monotonically_increasing_id())
    coalesced_df = indexed_df.coalesce(1).sortWithinPartitions("_order").drop("_order")
    with files.TemporaryFolder(
        spark, posixpath.dirname(path) or ".", "_unfinished"
    ) as staging:
        parts_folder = f"{staging}/parts"
        row_count = (
            write_crlf_parts(coalesced_df, parts_folder)[0]
            if crlf
            else write_csv_parts(coalesced_df, parts_folder)
        )
        (part_file,) = files.data_file_names(spark, parts_folder)
        files.publish_file(spark, f"{parts_folder}/{part_file}", path)
    return row_count
