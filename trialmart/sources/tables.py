"""Readers for the six registry tables and the raw deliveries, always using their declared schemas."""

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trialmart import schemas
from trialmart.sources.store import Store, Version

# By default, a file stream ignores late files that are over a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 10_000


class Tables(Mapping[str, DataFrame]):
    """The six registry tables. Each is opened lazily, so a job lists only the files it needs."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, version: Version) -> "Tables":
        """Return the tables of a store version."""
        return cls(version.read)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(schemas.TABLE_SCHEMAS)

    @property
    def trials(self) -> DataFrame:
        return self["trials"]

    @property
    def sponsors(self) -> DataFrame:
        return self["sponsors"]

    @property
    def conditions(self) -> DataFrame:
        return self["conditions"]

    @property
    def locations(self) -> DataFrame:
        return self["locations"]

    @property
    def trial_sponsors(self) -> DataFrame:
        return self["trial_sponsors"]

    @property
    def trial_conditions(self) -> DataFrame:
        return self["trial_conditions"]

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for `spark.sql`."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a registry table or raw delivery from `<data_dir>/<name>.parquet`."""
    return read_with_table_schema(spark, f"{data_dir}/{name}.parquet", name)


def read_with_table_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet data from `path` using the schema of the named table or delivery."""
    return spark.read.schema(
        (schemas.TABLE_SCHEMAS | schemas.DELIVERY_SCHEMAS)[name]
    ).parquet(path)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it is too small for Spark to split. JSON compresses about 20x."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() * 2 <= num_cores
        else df
    )


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or any of its subfolders."""
    reader = spark.readStream.schema(schema).options(
        **UNLIMITED_FILE_AGE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def stream_with_delivery_schema(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files under a folder using the schema of the named delivery."""
    return stream_parquet(
        spark, folder, schemas.DELIVERY_SCHEMAS[name], files_per_batch
    )


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the registry tables from the current version of a store, or from a folder of `<name>.parquet` tables."""
    version = Store(spark, location).current()
    if not version.number:
        return Tables(lambda name: read_table(spark, location, name))

    def read_stored_table(name: str) -> DataFrame:
        if name not in version.tables:
            raise LookupError(f"{location} holds no table {name!r}")
        return version.read(name)

    return Tables(read_stored_table)
