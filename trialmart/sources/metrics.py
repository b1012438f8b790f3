"""Collect metrics during a write to avoid a second scan of the data."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, struct, to_json, xxhash64

T = TypeVar("T")


def write_and_measure(
    df: DataFrame, write: Callable[[DataFrame], T], *metrics: Column
) -> tuple[T, *tuple[Any, ...]]:
    """Call `write` on the DataFrame and return its result, followed by the observed value of each aggregate metric."""
    observation = Observation()
    metrics_by_name = {
        f"measure_{index}": metric for index, metric in enumerate(metrics)
    }
    result = write(
        df.observe(
            observation,
            *(metric.alias(name) for name, metric in metrics_by_name.items()),
        )
    )
    values = observation.get
    return result, *(values[name] for name in metrics_by_name)


def content_digest() -> Column:
    """Return an aggregate that fingerprints a table's rows, independent of their order, partitioning and location."""
    row_json = to_json(
        struct("*"),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    return concat_ws(":", count("*"), F.sum(xxhash64(row_json).cast("decimal(20,0)")))
