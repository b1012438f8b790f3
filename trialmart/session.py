"""Spark session setup with settings tuned for these jobs. The settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch reuses the same generated classes, and the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Streaming state grows with the registry, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Every task holds one Arrow batch in the JVM and another in its Python worker, and the default size is 64 MiB.
WORKER_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # One sponsor or umbrella trial can be a third of a table; splitting the skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **STATE_SETTINGS,
    **WORKER_SETTINGS,
}

_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster settings and `settings` take precedence over the recommended defaults."""
    builder = SparkSession.builder.appName("trialmart").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate(),
        RECOMMENDED_SETTINGS,
    )


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Apply each setting that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: int | str
) -> Iterator[None]:
    """Temporarily override a session setting, for scans and streams that have no equivalent reader or writer option."""
    with _settings_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)
