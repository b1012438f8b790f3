"""Read a table as a streaming source, so that backfills use the same checkpointing as a live feed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from trialmart.sources import files
from trialmart.sources.metrics import content_digest
from trialmart.sources.tables import FILES_PER_BATCH, stream_parquet

MIN_BATCHES = 3


def _claim_source_marker(spark: SparkSession, marker_path: str, source_id: str) -> None:
    if not files.exists(spark, marker_path):
        files.create_file(spark, marker_path, source_id)
    elif files.read_text(spark, marker_path) != source_id:
        raise ValueError(
            f"{marker_path} belongs to the backfill of another table; choose another output folder"
        )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str, output: str
) -> DataFrame:
    """Stream the `schema` columns of `<data_dir>/<name>.parquet` for the job that writes to `output`.

    A table with at least `MIN_BATCHES` files is streamed in place, so later runs also pick up new files. Spark tracks
    progress per file, so a table with fewer is first repartitioned, once, into a copy next to the checkpoint.
    """
    path = f"{data_dir}/{name}.parquet"
    copy_path = f"{output}/_inputs/{name}"
    df = spark.read.schema(schema).parquet(path)
    files_df = df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    file_count, digest = files_df.agg(count("*"), content_digest()).first()
    read_in_place = file_count >= MIN_BATCHES
    _claim_source_marker(
        spark,
        f"{copy_path}.source",
        files.qualify_path(spark, path) if read_in_place else digest,
    )

    if not read_in_place:
        if not files.exists(spark, copy_path):
            num_partitions = max(df.rdd.getNumPartitions(), MIN_BATCHES)
            with files.new_edition(spark, f"{output}/_inputs", name) as staging_dir:
                df.repartition(num_partitions, df.columns[0]).write.parquet(staging_dir)
        path = copy_path
        file_count = len(files.data_file_names(spark, copy_path))
    return stream_parquet(
        spark, path, schema, min(math.ceil(file_count / MIN_BATCHES), FILES_PER_BATCH)
    )
