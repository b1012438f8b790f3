"""Register Parquet folders as session catalog tables, for lookup by name and for bucketed reads and writes.

All tables are external, so dropping one never deletes its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trialmart.sources import files

_LAYOUT_PROPERTY = "trialmart.layout"


class BucketSpec(NamedTuple):
    """Hash bucketing on `column` into `count` buckets, which lets joins on that column avoid a shuffle."""

    column: str
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, self.column)


class TableDefinition(NamedTuple):
    """Catalog metadata for a folder: its DDL schema, fully qualified location and optional bucket spec."""

    columns: str
    location: str
    buckets: BucketSpec | None

    @property
    def layout(self) -> str:
        return (
            f"{self.buckets.count if self.buckets else 'no'} buckets in {self.location}"
        )

    def statement(self, name: str) -> str:
        """Build the CREATE TABLE statement that registers the folder as an external table without copying data."""
        lines = [
            f"CREATE TABLE {name} ({' '.join(self.columns.split())})",
            "USING parquet",
        ]
        if self.buckets:
            lines.append(
                f"CLUSTERED BY ({self.buckets.column}) INTO {self.buckets.count} BUCKETS"
            )
        lines.append(f"LOCATION {_quote_sql_literal(self.location)}")
        lines.append(
            f"TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = {_quote_sql_literal(self.layout)})"
        )
        return "\n".join(lines)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualify_sql_name(*parts: str) -> str:
    """Return the quoted, fully qualified name of a session catalog database or table, whichever catalog is current."""
    return ".".join(
        ["spark_catalog", *(f"`{part.replace('`', '``')}`" for part in parts)]
    )


def get_registered_layout(spark: SparkSession, name: str) -> str | None:
    """Return the layout recorded by `register_table`, or None if the table does not exist.

    Raises FileExistsError if the table was not registered by this library.
    """
    if not spark.catalog.tableExists(name):
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if _LAYOUT_PROPERTY not in properties:
        raise FileExistsError(
            f"the table {name} was not published by this library; choose another database"
        )
    return properties[_LAYOUT_PROPERTY]


def register_table(spark: SparkSession, name: str, definition: TableDefinition) -> None:
    """Create or replace a table over the folder's current files, or just refresh it if the layout is unchanged."""
    if get_registered_layout(spark, name) == definition.layout:
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(definition.statement(name))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark requires a catalog table for bucketing, but no longer needs it once the plan is resolved.
    """
    name = qualify_sql_name("default", f"trialmart_{uuid.uuid4().hex}")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_bucketed_table(spark: SparkSession, definition: TableDefinition) -> DataFrame:
    """Read a folder as a bucketed table so that Spark can use its bucketing metadata."""
    with _temporary_table_name(spark) as name:
        spark.sql(definition.statement(name))
        return spark.table(name)


def write_bucketed_table(
    df: DataFrame, folder: str, bucket_spec: BucketSpec, order_by: str
) -> None:
    """Write bucketed Parquet files to a new folder.

    Each task writes one file per bucket it holds, so repartition with `BucketSpec.deal` first.
    """
    with _temporary_table_name(df.sparkSession) as name:
        writer = df.write.bucketBy(bucket_spec.count, bucket_spec.column).sortBy(
            order_by
        )
        writer.saveAsTable(
            name, format="parquet", path=files.qualify_path(df.sparkSession, folder)
        )


def write_empty_bucket(df: DataFrame, folder: str) -> None:
    """Add a zero-row Parquet file so readers can infer the schema. Spark writes no file for an empty bucket."""
    spark = df.sparkSession
    with files.TemporaryFolder(spark, folder, "_columns") as staging:
        df.limit(0).write.parquet(f"{staging}/empty")
        (part_file,) = files.data_file_names(spark, f"{staging}/empty")
        files.move(
            spark,
            f"{staging}/empty/{part_file}",
            f"{folder}/part-00000-{uuid.uuid4()}_00000.c000.parquet",
        )
