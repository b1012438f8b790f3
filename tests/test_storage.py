import tempfile
from contextlib import suppress
from contextvars import Context
from functools import partial
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import arrow_rows, read_parquet_with_arrow, collect_sorted
from trialmart.concurrency import run_concurrently
from trialmart.sources import files
from trialmart.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_path,
    scratch_scope,
)
from trialmart.sources.store import (
    ConcurrentCommitError,
    UnfinishedCommitError,
    publish_table,
)
from trialmart.sources.tables import open_tables


def test_table_path_contains_exactly_the_committed_rows(spark, store):
    publish_table(spark.range(2), store.root, "numbers")
    first_version = store.current()
    stale_draft = store.draft()
    stale_draft.replace("numbers", spark.range(10, 11))
    stale_draft.write()
    assert store.current() == first_version
    assert sorted(
        arrow_rows(read_parquet_with_arrow(first_version.path("numbers")))
    ) == [(0,), (1,)]
    assert store.unused_folders() == [f"{store.root}/_earlier/0000000001"]

    publish_table(spark.range(20, 21), store.root, "numbers")
    assert arrow_rows(read_parquet_with_arrow(f"{store.root}/numbers")) == [(20,)]
    _, superseded_dir, uncommitted_dir = store.unused_folders()
    assert sorted(arrow_rows(read_parquet_with_arrow(superseded_dir))) == [(0,), (1,)]
    assert arrow_rows(read_parquet_with_arrow(uncommitted_dir)) == [(10,)]
    with pytest.raises(ConcurrentCommitError):
        stale_draft.commit()


@pytest.mark.parametrize("moves_done", range(5))
def test_recovery_completes_commit_interrupted_between_moves(
    spark, store, monkeypatch, moves_done
):
    def make_range_df(*bounds):
        return spark.range(*bounds, numPartitions=1)

    def interrupt_moves(spark, root, moves):
        assert len(moves) == 4
        original_move(spark, root, moves[:moves_done])
        raise InterruptedError

    draft = store.draft()
    original_move = files.move_each_once
    draft.replace("replaced", make_range_df(0, 2))
    draft.replace("changed", make_range_df(0, 3))
    draft.commit()
    draft = store.draft()
    draft.replace("replaced", make_range_df(5, 6))
    draft.remove("changed", make_range_df(1, 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_each_once", interrupt_moves)
        draft.commit()

    with pytest.raises(UnfinishedCommitError):
        store.current()
    assert store.recover() == store.current()
    actual_ids = [
        sorted(read_parquet_with_arrow(f"{store.root}/{table}")["id"].to_pylist())
        for table in ("replaced", "changed")
    ]
    assert actual_ids == [[5], [0, 2]]


def test_draft_applies_changes_in_order(spark, store):
    publish_table(spark.range(4), store.root, "numbers")
    draft = store.draft()
    draft.append("numbers", spark.range(4, 6))
    draft.remove("numbers", spark.range(2, 5))
    draft.append("numbers", spark.range(3, 4))
    assert (
        collect_sorted(draft.read("numbers"))
        == [(0,), (1,), (3,), (5,)]
        == collect_sorted(draft.commit().read("numbers"))
    )


def test_store_reset_drops_its_tables_and_preserves_unrelated_folders(spark, store):
    publish_table(spark.range(1), store.root, "numbers")
    Path(store.root, "notes").mkdir()
    with pytest.raises(FileExistsError, match="not a table of this store"):
        publish_table(spark.range(1), store.root, "notes")
    store.draft(empty=True).commit()
    assert files.data_file_names(spark, store.root) == ["notes"]


def test_exactly_one_concurrent_commit_succeeds(spark, store):
    drafts = [store.draft() for _ in range(8)]
    barrier = Barrier(8)

    def try_commit(draft):
        barrier.wait()
        with suppress(ConcurrentCommitError):
            return draft.commit()

    assert (
        sum(
            map(
                bool,
                run_concurrently(
                    spark, [partial(try_commit, draft) for draft in drafts]
                ),
            )
        )
        == 1
    )
    assert files.list_names(spark, f"{store.root}/_commits") == ["0000000001.json"]


def test_latest_commit_is_found_for_any_history_length(store):
    for commit_count in range(1, 20):
        draft = store.draft()
        draft.marks["count"] = draft.marks.get("count", 0) + 1
        draft.commit()
        assert store.current().marks == {"count": commit_count}


def test_publish_file_replaces_target_when_rename_cannot_overwrite(
    spark, tmp_path, monkeypatch
):
    original_locate = files._locate

    def locate_on_fake_distributed_fs(spark, path):
        fs, hadoop_path = original_locate(spark, path)
        delegated_methods = {
            name: getattr(fs, name) for name in ("isDirectory", "getUri", "getConf")
        }
        return (
            SimpleNamespace(rename=lambda src, dst: False, **delegated_methods),
            hadoop_path,
        )

    monkeypatch.setattr(files, "_locate", locate_on_fake_distributed_fs)
    (tmp_path / "finished").write_text("new")
    (tmp_path / "report.csv").write_text("old")
    files.publish_file(spark, str(tmp_path / "finished"), str(tmp_path / "report.csv"))
    monkeypatch.undo()

    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "report.csv": "new"
    }


def test_missing_registry_table_raises_instead_of_reading_as_empty(spark, store):
    store.draft().commit()
    with pytest.raises(LookupError, match="trials"):
        open_tables(spark, store.root)["trials"]


def test_publish_table_rejects_overwriting_table_with_load_state(spark, example_store):
    with pytest.raises(ValueError, match="keeps its progress"):
        publish_table(spark.range(1), example_store.root, "sponsors")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_dir = get_table_dir(materialize(spark.range(1)))
    with scratch_scope(spark):
        (inner_dir,) = map(
            get_table_dir,
            run_concurrently(spark, [lambda: materialize(spark.range(1))]),
        )
        assert inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not inner_dir.exists()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Context().run(
            scratch_path, SimpleNamespace(sparkContext=context, conf={}), "table"
        )


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    path = Context().run(
        scratch_path, SimpleNamespace(sparkContext=context, conf={}), "table"
    )
    assert Path(path).is_relative_to(tmp_path)


def test_task_retries_do_not_duplicate_or_double_count_rows(spark):
    def fail_first_attempt_after_output(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = spark.range(0, 100, 1, 2).mapInArrow(
        fail_first_attempt_after_output, "id BIGINT"
    )
    materialized_df, count = materialize_with_metric(flaky_df, F.count("*"))
    assert count == 100 and collect_sorted(materialized_df) == [
        (number,) for number in range(100)
    ]
