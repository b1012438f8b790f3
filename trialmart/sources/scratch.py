"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table outlives the loss of any executor, cuts lineage, lets later steps read single columns,
and tells the optimizer its true size.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from trialmart.sources.files import TemporaryFolder
from trialmart.sources.metrics import write_and_measure

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="trialmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active `scratch_scope`, or in the scratch root if no scope is active."""
    return (
        f"{_active_scope.get() or _get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Return a context manager that creates a folder in the scratch root and deletes it on exit."""
    return TemporaryFolder(spark, _get_scratch_root(spark), label)


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return `output_folder` if provided, otherwise a new scratch path for the job's output."""
    return output_folder or scratch_path(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the scratch tables created inside the block in a new folder, and delete that folder on exit.

    DataFrames built inside the block must not be used after it exits. Scratch tables created outside any scope
    are kept, because a lazily evaluated DataFrame may still read them.
    """
    with scratch_folder(spark, "scope") as folder:
        token = _active_scope.set(folder)
        try:
            yield
        finally:
            _active_scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a Parquet scratch table and read it back, so they are computed only once."""
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return the value of an aggregate metric observed during the write."""
    return write_and_measure(rows, materialize, metric)
