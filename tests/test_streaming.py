"""Tests for restarts, replays and late data. Full feeds are compared against SQL in `test_sql_definitions`."""

import os
import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    SCHEMAS,
    arrow_rows,
    make_arrow_table,
    make_df,
    read_parquet_with_arrow,
    collect_sorted,
    run_duckdb_sql,
    sort_rows,
    study,
)
from trialmart import catalog
from trialmart.sources.store import Draft, Store
from trialmart.sources.tables import stream_with_delivery_schema
from trialmart.streaming import alerts, backfill, queries
from trialmart.streaming.live_counts import start_totals_stream
from trialmart.streaming.sinks import append_to_folder


def day(day_of_month, **offset):
    return datetime(2025, 10, day_of_month, tzinfo=UTC) + timedelta(**offset)


class FileStreamSource:
    """A streaming source directory that tests write to one Parquet file at a time."""

    def __init__(self, spark, folder, table):
        self.folder = Path(folder) / table
        self.schema = SCHEMAS[table]
        self.folder.mkdir()
        self.stream = stream_with_delivery_schema(spark, str(self.folder), table)

    def deliver(self, *rows):
        staging_path = self.folder / "_landing"
        pq.write_table(make_arrow_table(self.schema, rows), staging_path)
        staging_path.rename(self.folder / f"{len(os.listdir(self.folder))}.parquet")


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "studies")


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_applied_exactly_once_despite_crash_before_or_after_commit(
    feed, store, monkeypatch, committed
):
    original_commit = Draft.commit

    def failing_commit(draft):
        if committed:
            original_commit(draft)
        raise OSError("lost the connection")

    feed.deliver((1, day(2), study("A")), (2, day(2), None))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "commit", failing_commit)
        start_totals_stream("daily_intake", feed.stream, store).awaitTermination()
    restarted_query = start_totals_stream("daily_intake", feed.stream, store)
    restarted_query.awaitTermination()

    assert collect_sorted(store.current().read("daily_intake")) == [
        (date(2025, 10, 2), 2, 1, 1, 1)
    ]
    assert store.current().marks["stream_id"] == restarted_query.id

    feed.deliver((3, day(2), study("A")))
    start_totals_stream("daily_intake", feed.stream, store).awaitTermination()
    assert arrow_rows(read_parquet_with_arrow(f"{store.root}/daily_intake")) == [
        (date(2025, 10, 2), 3, 1, 1, 1)
    ]


@pytest.mark.parametrize("name", catalog.queries("streaming"))
def test_incremental_runs_match_single_full_run(
    spark, small_dir, store, tmp_path, name
):
    def write_parts(table, parts):
        arrow_table = pq.read_table(f"{small_dir}/{table}.parquet")
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        for part in parts:
            pq.write_table(
                arrow_table.take(list(range(part, len(arrow_table), 4))),
                folder / f"{part}.parquet",
            )

    query = catalog.queries()[name]
    write_parts("trials", range(4))
    for parts in ([3, 1, 2], [0]):
        for table in ("page_files", "studies", "removals"):
            write_parts(table, parts)
        query(spark, str(tmp_path), store.root)
    expected = sort_rows(
        arrow_rows(run_duckdb_sql(small_dir, catalog.get_sql_definition(name)))
    )
    assert collect_sorted(query(spark, str(tmp_path), store.root)) == expected
    assert not list(Path(store.root, "_inputs").rglob("*.parquet"))


def test_single_file_backfill_runs_in_batches_and_resumes_after_interruption(
    spark, small_dir, store, monkeypatch
):
    original_commit = Draft.commit

    def commit_first_batch_only(draft):
        if draft.marks["batch_id"]:
            raise InterruptedError
        original_commit(draft)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "commit", commit_first_batch_only)
        queries.stream_status_mix(spark, small_dir, store.root)

    expected = run_duckdb_sql(
        small_dir, catalog.get_sql_definition("stream_status_mix")
    )
    assert collect_sorted(
        queries.stream_status_mix(spark, small_dir, store.root)
    ) == sort_rows(arrow_rows(expected))
    assert store.current().number == backfill.MIN_BATCHES


def test_batch_updates_state_only_for_its_id_prefixes(feed, store):
    four_trials_per_prefix = [(n, None, study(f"T{250 * n:05d}")) for n in range(200)]
    for batch in (
        four_trials_per_prefix,
        [(n, None, study("T07250")) for n in range(200, 5000)],
    ):
        feed.deliver(*batch)
        query = start_totals_stream(
            "status_mix", feed.stream, store, state_partitions=2
        )
        query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (50, 1)
    assert list(store.current().tables) == ["status_mix"]


def test_trials_sharing_id_prefix_are_tracked_separately_in_any_arrival_order(
    spark, feed, tmp_path
):
    rng = random.Random(0)
    ids = ["T", "T0", "T00", "T000", "T0000", "T1", "T1\n", "t1", "7", "07", "", None]
    records = [
        (
            2**53 + n,
            rng.randint(1, 6),
            rng.choice(ids),
            rng.choice(["A", "B", "", None]),
        )
        for n in range(60)
    ]
    arrivals = rng.sample(records * 2, 120)
    stores = {
        table: Store(spark, str(tmp_path / table))
        for table in ("status_mix", "daily_intake")
    }
    for batch in (arrivals[:20], arrivals[20:]):
        feed.deliver(
            *(
                (record_id, day(fetch_day), study(nct_id, status=status))
                for record_id, fetch_day, nct_id, status in batch
            )
        )
        for table, store in stores.items():
            start_totals_stream(
                table, feed.stream, store, state_partitions=2
            ).awaitTermination()

    latest_status_by_trial = {
        nct_id: status for _, _, nct_id, status in records if nct_id
    }
    statuses, intake = (
        collect_sorted(store.current().read(table)) for table, store in stores.items()
    )
    assert {status: count for status, count, _ in statuses} == Counter(
        latest_status_by_trial.values()
    )
    fetch_days_per_trial = [
        {fetch_day for _, fetch_day, nct_id, _ in records if nct_id == trial_id}
        for trial_id in latest_status_by_trial
    ]
    assert intake == [
        (
            day(day_of_month).date(),
            sum(fetch_day == day_of_month for _, fetch_day, _, _ in arrivals),
            sum(
                fetch_day == day_of_month and not nct_id
                for _, fetch_day, nct_id, _ in arrivals
            ),
            sum(day_of_month in fetch_days for fetch_days in fetch_days_per_trial),
            sum(day_of_month == min(fetch_days) for fetch_days in fetch_days_per_trial),
        )
        for day_of_month in range(1, 7)
    ]


def test_backfill_cannot_resume_with_different_source(
    spark, small_dir, empty_dir, store
):
    queries.stream_daily_intake(spark, empty_dir, store.root)
    with pytest.raises(ValueError, match="another table"):
        queries.stream_daily_intake(spark, small_dir, store.root)


def test_stream_rejects_store_with_mismatched_stream_id(feed, store):
    draft = store.draft()
    draft.marks.update(stream_id="an earlier stream", batch_id=7)
    draft.commit()
    feed.deliver((1, day(2), study("A")))
    with pytest.raises(StreamingQueryException, match="do not belong to the progress"):
        start_totals_stream("daily_intake", feed.stream, store).awaitTermination()


def test_late_record_backdates_first_seen_date(feed, store):
    for batch in (
        [(1, day(5), study("A"))],
        [(2, day(3), study("A")), (3, day(5), study("A")), (4, None, study("B"))],
    ):
        feed.deliver(*batch)
        start_totals_stream("daily_intake", feed.stream, store).awaitTermination()

    assert collect_sorted(store.current().read("daily_intake")) == [
        (date(2025, 10, 3), 1, 0, 1, 1),
        (date(2025, 10, 5), 2, 0, 1, 0),
    ]


def test_only_newer_records_update_trial_status(feed, store):
    steps = [
        (
            [(5, "A", "RECRUITING"), (6, "B", None)],
            [("RECRUITING", 1, 50.0), (None, 1, 50.0)],
        ),
        ([(9, "A", None)], [(None, 2, 100.0)]),
        (
            [(7, "A", "SUSPENDED"), (6, "B", None), (8, "C", "")],
            [("", 1, 33.3), (None, 2, 66.7)],
        ),
        ([(8, "A", "SUSPENDED"), (10, "C", None)], [(None, 3, 100.0)]),
    ]
    for batch, expected in steps:
        feed.deliver(
            *(
                (record_id, None, study(nct_id, status=status))
                for record_id, nct_id, status in batch
            )
        )
        start_totals_stream("status_mix", feed.stream, store).awaitTermination()
        assert collect_sorted(store.current().read("status_mix")) == expected


def test_running_stream_replaces_entire_site_list(feed, store):
    france = {"country": "France"}
    japan = {"country": "Japan"}
    steps = [
        (
            [(1, "A", [france, france, japan, None]), (2, "B", [france])],
            [("France", 2, 3), ("Japan", 1, 1)],
        ),
        ([(3, "A", None), (2, "B", [france])], [("France", 1, 1)]),
    ]
    query = start_totals_stream(
        "sites_by_country", feed.stream, store, interval="200 milliseconds"
    )
    try:
        for batch, expected in steps:
            feed.deliver(
                *(
                    (record_id, None, study(nct_id, sites=sites))
                    for record_id, nct_id, sites in batch
                )
            )
            query.processAllAvailable()
            assert collect_sorted(store.current().read("sites_by_country")) == expected
    finally:
        query.stop()


def test_alerts_are_deduplicated_across_restarts(spark, feed, tmp_path):
    trials_df = make_df(
        spark,
        "trials",
        [("A", None, None, "RECRUITING"), ("B", None, None, "COMPLETED")],
    )
    output_path = str(tmp_path / "alerts")
    for statuses in (
        ["SUSPENDED", "SUSPENDED"],
        ["RECRUITING", "SUSPENDED", "TERMINATED"],
    ):
        feed.deliver(
            *(
                (0, None, study(nct_id, status=status))
                for nct_id in "AB"
                for status in statuses
            )
        )
        query = append_to_folder(
            alerts.detect_stopped_trials(feed.stream, trials_df), output_path
        )
        query.awaitTermination()

    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [2, 2]
    alerts_df = spark.read.parquet(output_path).select("nct_id", "reported_status")
    assert collect_sorted(alerts_df) == [("A", "SUSPENDED"), ("A", "TERMINATED")]


def test_join_retains_fetches_for_late_removals_until_watermark_passes(
    spark, feed, tmp_path
):
    removals = FileStreamSource(spark, tmp_path, "removals")
    output_path = str(tmp_path / "matches")
    matches_df = alerts.detect_refetches_after_removal(
        feed.stream, removals.stream, max_lateness=timedelta(days=40)
    )
    fetch_times = [day(20, microseconds=-1), day(20, microseconds=999_999)]
    fetch_times += [day(20, hours=720), day(20, hours=720, microseconds=1)]

    feed.deliver(
        *(
            (record_id, fetched_at, study("A"))
            for record_id, fetched_at in enumerate(fetch_times)
        )
    )
    append_to_folder(matches_df, output_path, state_partitions=2).awaitTermination()
    removals.deliver(*[(7, day(20), "trial", "A")] * 2, (8, day(20), "sponsor", "A"))
    append_to_folder(matches_df, output_path).awaitTermination()

    assert collect_sorted(spark.read.parquet(output_path)) == [
        (7, 1, "A", 0),
        (7, 2, "A", 720 * 3600),
    ]

    feed.deliver((9, day(20, days=200), study("B")))
    removals.deliver((9, day(20, days=200), "trial", "C"))
    query = append_to_folder(matches_df, output_path)
    query.awaitTermination()
    (join_state,) = (
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "symmetricHashJoin"
    )
    assert (join_state.numRowsTotal, join_state.numShufflePartitions) == (
        1 + alerts.NUM_SALTS,
        2,
    )
