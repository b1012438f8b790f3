import os
import shutil
from pathlib import Path

import pytest

from tests import worked_example
from tests.builders import (
    get_physical_plan,
    settings,
    write_data_folder,
    write_page_folder,
)
from tests.messy_registry import generate_messy_registry
from trialmart.plans.load import full_refresh
from trialmart.session import build_session
from trialmart.sources.pages import read_pages
from trialmart.sources.scratch import scratch_scope
from trialmart.sources.store import Store

# Set explicitly because size-based bucketing would give the tiny test tables a single bucket.
BUCKETS = 3


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC with daylight saving time to expose any time zone dependence.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # The inputs are tiny, so explaining and compiling query plans dominates the runtime.
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def tidy_scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins so tiny inputs are shuffled like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def action_plans(spark, monkeypatch):
    """Capture the physical plan of every subsequent write and collect in the test, with untruncated scan paths."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_collect = df_class.collect

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    monkeypatch.setattr(
        df_class, "collect", lambda df: original_collect(record_plan(df))
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield plans


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), BUCKETS)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("messy"), **generate_messy_registry(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example_pages(tmp_path_factory):
    return write_page_folder(tmp_path_factory.mktemp("pages"), worked_example.PAGES)


@pytest.fixture(scope="session")
def example(spark, example_pages, tmp_path_factory):
    """Load the worked example with a full refresh. Tests that modify it should use `example_store` instead."""
    shared_store = Store(spark, str(tmp_path_factory.mktemp("example")), BUCKETS)
    return full_refresh(read_pages(spark, example_pages), shared_store)


@pytest.fixture
def example_store(example, store):
    shutil.copytree(example.root, store.root)
    return store
