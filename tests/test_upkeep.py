from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    list_data_files,
    make_df,
    records,
    collect_sorted,
    study,
    tables,
)
from trialmart.ingest.records import clean_records
from trialmart.maintenance import changes, integrity, merge, queries
from trialmart.maintenance.counts import count_rows_by_table
from trialmart.plans import cluster, upkeep
from trialmart.schemas import TRIAL_COLUMNS
from trialmart.sources.metrics import content_digest
from trialmart.sources.tables import Tables, open_tables, read_table


def test_audit_counts_each_violation_type(spark):
    invalid_tables = tables(
        spark,
        trials=[("A",), ("A",), (None,), ("B",)],
        sponsors=[(1, "Acme"), (1, "Acme"), (2, "acme"), (3, None)],
        conditions=[(1, " "), (2, "")],
        locations=[(1, "A"), (1, None), (2, "a"), (3, "a")],
        trial_sponsors=[
            ("A", 1, "LEAD"),
            ("A", 1, "LEAD"),
            ("A", 1, None),
            ("Z", 9, "LEAD"),
        ],
        trial_conditions=[("B", 1), ("B", None), ("B", 7)],
    )
    assert collect_sorted(integrity.audit(invalid_tables)) == [
        ("conditions", "primary_key", 0),
        ("conditions", "unique_name", 0),
        ("locations", "primary_key", 1),
        ("locations", "trial_exists", 2),
        ("sponsors", "primary_key", 1),
        ("sponsors", "unique_name", 2),
        ("trial_conditions", "condition_exists", 1),
        ("trial_conditions", "primary_key", 1),
        ("trial_conditions", "trial_exists", 0),
        ("trial_sponsors", "primary_key", 2),
        ("trial_sponsors", "sponsor_exists", 1),
        ("trial_sponsors", "trial_exists", 1),
        ("trials", "primary_key", 2),
    ]
    with pytest.raises(integrity.IntegrityError, match="locations.trial_exists: 2"):
        integrity.require_integrity(invalid_tables)


def test_merge_delivery_is_idempotent_and_preserves_existing_ids(spark, store):
    existing_tables = tables(
        spark,
        trials=[("A", "stored title")],
        sponsors=[(5, "Acme", "OTHER"), (6, "Idle", "NIH")],
        conditions=[(2, "Melanoma")],
        locations=[(40, "A")],
        trial_sponsors=[("A", 5, "LEAD"), ("A", 90, "COLLABORATOR")],
        trial_conditions=[("A", 2)],
    )
    delivery_df = records(
        spark,
        study(
            "A",
            title="new title",
            lead=("Acme.", "INDUSTRY"),
            conditions=["Melanoma"],
            sites=[{}],
        ),
        study(
            "B",
            lead=("New", None),
            collaborators=[("Acme", "NIH")],
            conditions=["Glioma"],
        ),
        study("", lead=("Nameless", None)),
        study("C", sites=[{"status": "x" * 51}]),
    )
    upkeep.import_tables(existing_tables, store)

    version = upkeep.merge_delivery(delivery_df, store, "monday")

    merged = Tables.of(version)
    assert collect_sorted(merged.trials.select("nct_id", "brief_title")) == [
        ("A", "stored title"),
        ("B", None),
    ]
    assert collect_sorted(merged.sponsors) == [
        (5, "Acme", "INDUSTRY"),
        (6, "Idle", "NIH"),
        (91, "New", None),
    ]
    assert collect_sorted(merged.trial_sponsors.drop("lead_or_collaborator")) == [
        ("A", 5),
        ("A", 90),
        ("B", 5),
        ("B", 91),
    ]
    assert collect_sorted(merged.trial_conditions) == [("A", 2), ("B", 3)]
    assert collect_sorted(merged.locations.select("location_id", "nct_id")) == [
        (40, "A"),
        (41, "A"),
    ]
    skipped_df = version.read(upkeep.SKIPPED_RECORDS).select("record_id", "reason")
    assert collect_sorted(skipped_df) == [(30, "missing_id"), (40, "too_long")]
    assert upkeep.merge_delivery(delivery_df, store, "monday") == version
    with pytest.raises(ValueError, match="other records"):
        upkeep.merge_delivery(delivery_df.limit(1), store, "monday")

    reclassified = upkeep.merge_delivery(
        records(spark, study("A", lead=("Acme", None))), store, "tuesday"
    )
    assert collect_sorted(Tables.of(reclassified).sponsors) == [
        (5, "Acme", None),
        (6, "Idle", "NIH"),
        (91, "New", None),
    ]


def test_bulk_merge_matches_incremental_merge_with_nulls_and_duplicates(
    spark, store, monkeypatch
):
    existing_tables = tables(
        spark,
        trials=[("A",), ("A",), (None,), ("idle",)],
        sponsors=[(1, "Acme", "NIH"), (1, "Acme", "NIH"), (2, None), (3, "Idle")],
        conditions=[(1, "x"), (2, None), (3, "")],
        trial_sponsors=[
            ("A", 1, "LEAD"),
            ("A", 1, "LEAD"),
            ("B", 1, None),
            (None, 1, "LEAD"),
        ],
        trial_conditions=[("B", 1), ("A", None), ("idle", 3)],
    )
    delivery_df = records(
        spark,
        *(
            study(nct_id, lead=("Acme", "FED"), conditions=["x"])
            for nct_id in (*"ABB", None)
        ),
    )

    def run_merge(bulk_threshold):
        monkeypatch.setattr("trialmart.sources.store.BULK_SHARE", bulk_threshold)
        draft = store.draft()
        upkeep.stage_table_copies(draft, existing_tables)
        upkeep.stage_delivery(draft, delivery_df)
        return {
            name: collect_sorted(draft.read(name))
            for name in (*existing_tables, upkeep.DELIVERIES)
        }

    bulk_result = run_merge(0)
    assert bulk_result == run_merge(1)
    assert bulk_result["trial_conditions"] == [
        ("A", 1),
        ("A", None),
        ("B", 1),
        ("idle", 3),
    ]
    assert bulk_result[upkeep.DELIVERIES] == [
        tuple(delivery_df.agg(content_digest()).first()) * 2
    ]


def test_merging_empty_delivery_is_idempotent(spark, store):
    version = upkeep.merge_delivery(records(spark), store)
    assert collect_sorted(version.read(upkeep.DELIVERIES)) == [("0", "0")]
    assert upkeep.merge_delivery(records(spark, study("A")).limit(0), store) == version


def test_removals_cascade_and_are_idempotent(spark, example, example_store):
    requests = [
        ("trial", "NCT01"),
        ("trial", "nct02"),
        ("sponsor", "State U"),
        ("condition", None),
        ("site", "NCT03"),
    ]
    removals_df = make_df(spark, "entity STRING, entity_key STRING", requests * 2)

    version = upkeep.apply_removals(removals_df, example_store)

    remaining_tables = dict(Tables.of(version))
    rerun_tables = Tables.of(upkeep.apply_removals(removals_df, example_store))
    counts_df = count_rows_by_table(
        before=Tables.of(example), after=remaining_tables, again=rerun_tables
    )
    assert collect_sorted(counts_df) == [
        ("conditions", 4, 4, 4),
        ("locations", 7, 3, 3),
        ("sponsors", 5, 4, 4),
        ("trial_conditions", 6, 3, 3),
        ("trial_sponsors", 10, 4, 4),
        ("trials", 6, 5, 5),
    ]
    assert version.marks["last_location_id"] == 7
    assert (
        version.read("trial_pages").count(),
        version.read("sponsor_pages").count(),
    ) == (5, 4)


def test_preview_counts_cascading_deletes_without_writing(spark, example_store):
    removals_df = make_df(
        spark,
        "entity STRING, entity_key STRING",
        [("trial", "NCT01"), ("sponsor", "State U")] * 2,
    )
    paths_before = set(Path(example_store.root).rglob("*"))
    preview = collect_sorted(upkeep.preview_removals(removals_df, example_store))
    assert set(Path(example_store.root).rglob("*")) == paths_before
    assert [deleted for _, _, deleted, _ in preview] == [0, 4, 1, 3, 6, 1]

    remaining_counts_df = count_rows_by_table(
        rows=Tables.of(upkeep.apply_removals(removals_df, example_store))
    )
    assert collect_sorted(remaining_counts_df) == [
        (table, after) for table, _, _, after in preview
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_removal_rewrites_only_files_containing_its_key(spark, store):
    ids = [f"T{i:03d}" for i in range(200)]
    existing_tables = tables(
        spark,
        trials=[(nct_id,) for nct_id in ids],
        conditions=[(1, "common"), (2, "rare")],
        locations=list(enumerate(ids)),
        trial_conditions=[*((nct_id, 1) for nct_id in ids), ("T007", 2)],
    )
    upkeep.import_tables(
        Tables(lambda name: existing_tables[name].repartition(4)),
        replace(store, buckets=4),
    )

    def remove_and_count_replaced_files(*request):
        before = list_data_files(store.current())
        after = list_data_files(
            upkeep.apply_removals(
                make_df(spark, "entity STRING, entity_key STRING", [request]), store
            )
        )
        return {
            table: len(before[table] - after[table])
            for table in before
            if before[table] != after[table]
        }

    assert remove_and_count_replaced_files("condition", "rare") == {
        "conditions": 1,
        "trial_conditions": 1,
    }
    assert remove_and_count_replaced_files("trial", "T100") == {
        "trials": 1,
        "locations": 1,
        "trial_conditions": 1,
    }
    assert remove_and_count_replaced_files("trial", "T100") == {}
    assert remove_and_count_replaced_files("condition", "common") == {
        "conditions": 1,
        "trial_conditions": 4,
    }
    row_counts = {
        name: spark.read.parquet(f"{store.root}/{name}").count()
        for name in existing_tables
    }
    assert {name: count for name, count in row_counts.items() if count} == {
        "trials": 199,
        "locations": 199,
    }


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("removed_trials", "searches"), [(1, 2), (30, 1)])
def test_files_marked_for_rewrite_are_not_rescanned(
    spark, store, action_plans, removed_trials, searches
):
    ids = [f"T{i:02d}" for i in range(40)]
    links = [
        (nct_id, condition_id)
        for nct_id in (*ids, "gone", None)
        for condition_id in (1, 2, 2, None)
    ]
    existing_tables = tables(
        spark,
        trials=[(nct_id,) for nct_id in ids],
        conditions=[(1, "x")],
        trial_conditions=links,
    )
    upkeep.import_tables(existing_tables, store)
    requests = [
        *(("trial", nct_id) for nct_id in ids[:removed_trials]),
        ("trial", None),
        ("condition", "x"),
    ]

    version = upkeep.apply_removals(
        make_df(spark, "entity STRING, entity_key STRING", requests), store
    )

    assert (
        sum(
            plan.count("/trial_conditions]")
            for plan in action_plans
            if "LeftSemi" in plan
        )
        == searches
    )
    expected_links = [
        link for link in links if link[0] not in ids[:removed_trials] and link[1] != 1
    ]
    assert collect_sorted(version.read("trial_conditions")) == expected_links


def test_apply_removals_raises_for_missing_store(spark, store):
    with pytest.raises(LookupError):
        upkeep.apply_removals(make_df(spark, "removals", []), store)


def test_updates_trials_and_deduplicates_sites(spark, example_store):
    updates = [study("NCT05", status=status) for status in ("OLD", "NEW", "x" * 51)]
    upkeep.update_trials(records(spark, *updates, study("not stored")), example_store)
    updated = Tables.of(upkeep.drop_repeated_sites(example_store))
    assert updated.trials.count() == 6
    assert collect_sorted(
        updated.trials.filter("nct_id = 'NCT05'").select("overall_status", "start_date")
    ) == [("NEW", None)]
    assert collect_sorted(updated.locations.select("location_id")) == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_merge_sponsors_can_preserve_existing_classes(spark):
    existing_df = make_df(spark, "sponsors", [(7, "Acme", None)])
    delivery_df = clean_records(
        records(spark, study("A", lead=("Acme", "NIH"), collaborators=[("New", "FED")]))
    )
    assert collect_sorted(
        merge.merge_sponsors(existing_df, delivery_df, keep_classes=True)
    ) == [
        (7, "Acme", None, "unchanged"),
        (8, "New", "FED", "inserted"),
    ]


def test_table_merges_are_idempotent(spark, messy_dir):
    existing_tables = open_tables(spark, messy_dir)
    delivery_df = clean_records(read_table(spark, messy_dir, "studies"))

    sponsors_df = merge.merge_sponsors(existing_tables.sponsors, delivery_df).drop(
        "merge_action"
    )
    assert (
        merge.merge_sponsors(sponsors_df, delivery_df)
        .filter("merge_action != 'unchanged'")
        .isEmpty()
    )
    conditions_df = merge.merge_conditions(
        existing_tables.conditions, delivery_df
    ).drop("is_new")
    assert merge.merge_conditions(conditions_df, delivery_df).filter("is_new").isEmpty()
    trials_df = merge.upsert_trials(existing_tables.trials, delivery_df).select(
        *TRIAL_COLUMNS
    )
    assert (
        merge.upsert_trials(trials_df, delivery_df)
        .filter("merge_action != 'unchanged'")
        .isEmpty()
    )


def test_change_flag_is_written_only_to_changes_table(spark, messy_dir, store):
    queries.merge_conditions(spark, messy_dir, store.root)
    assert store.current().read("conditions").columns == [
        "condition_id",
        "condition_name",
    ]
    assert "is_new" in store.current().read("conditions_changes").columns


def test_delivery_changes_use_latest_record_per_trial(spark):
    existing_tables = tables(
        spark,
        trials=[
            {"nct_id": "A", "brief_title": "", "has_results": True},
            ("undelivered",),
        ],
        sponsors=[(1, "Acme")],
        conditions=[(1, "x")],
        locations=[(1, "A", None, ""), (2, "A", None, ""), (3, "undelivered")],
        trial_sponsors=[("A", 1, "LEAD"), ("A", 9, "LEAD"), ("A", 1, "other role")],
        trial_conditions=[("A", 1)],
    )
    latest_study = study(
        "A",
        start="2020",
        collaborators=[("Acme.", None)],
        conditions=["x", "x", ""],
        sites=[{}, None],
    )
    delivery_df = clean_records(
        records(spark, study("A", title="older"), latest_study, study("unstored"))
    )
    assert collect_sorted(changes.delivery_changes(existing_tables, delivery_df)) == [
        ("A", "brief_title", "", None),
        ("A", "collaborator", None, "Acme"),
        ("A", "has_results", "true", "false"),
        ("A", "lead", "Acme", None),
        ("A", "start_date", None, "2020-01-01"),
    ]


def test_approved_pairs_merge_transitively_into_sponsor_with_most_trials(spark, store):
    existing_tables = tables(
        spark,
        trials=[("A",), ("B",)],
        sponsors=[(1, "a", "FED"), (2, "b", "NIH"), (3, "c", None), (4, "d", None)],
        trial_sponsors=[
            ("A", 3, "LEAD"),
            ("B", 3, "LEAD"),
            ("A", 2, "LEAD"),
            ("gone", 1, "LEAD"),
            ("A", 9, "LEAD"),
        ],
    )
    pairs_df = make_df(
        spark,
        "sponsor_id_a BIGINT, sponsor_id_b BIGINT",
        [(1, 2), (3, 2), (3, 9), (9, 4), (None, 4)],
    )
    version = upkeep.consolidate_sponsors(existing_tables, pairs_df, store)
    assert collect_sorted(version.read("sponsors")) == [(3, "c", "NIH"), (4, "d", None)]
    assert [row[:2] for row in collect_sorted(version.read("trial_sponsors"))] == [
        ("A", 3),
        ("A", 9),
        ("B", 3),
        ("gone", 3),
    ]
    survivors_df = version.read(upkeep.SPONSOR_SURVIVORS).select(
        "sponsor_name", "survivor_id", "group_size"
    )
    assert collect_sorted(survivors_df) == [
        ("a", 3, 3),
        ("b", 3, 3),
        ("c", 3, 3),
        ("d", 4, 1),
    ]


def test_consolidate_sponsors_merges_null_and_duplicate_ids(spark, store):
    existing_tables = tables(
        spark,
        trials=[("A",)],
        sponsors=[(1, "a"), (2, "b"), (2, "b"), (None, "no id"), (3, None)],
        trial_sponsors=[
            ("A", 1, "LEAD"),
            ("A", 2, "LEAD"),
            ("B", None, "LEAD"),
            (None, 2),
            *[("A", 3, "LEAD")] * 2,
        ],
    )
    pairs_df = make_df(
        spark, "sponsor_id_a BIGINT, sponsor_id_b BIGINT", [(1, 2), (None, 2)]
    )
    version = upkeep.consolidate_sponsors(existing_tables, pairs_df, store)
    expected_links = [
        ("A", 1, "LEAD"),
        ("A", 3, "LEAD"),
        ("B", 1, "LEAD"),
        (None, 1, None),
    ]
    assert collect_sorted(version.read("trial_sponsors")) == expected_links
    assert collect_sorted(version.read("sponsors")) == [(1, "a", None), (3, None, None)]


@pytest.mark.usefixtures("like_a_cluster")
def test_clustered_files_are_full_and_sorted_with_skewed_key(spark, store):
    cities = ["A", *["Big"] * 100, "É", "é", None, None]
    existing_tables = tables(
        spark, locations=[(-i, "T", None, city) for i, city in enumerate(cities)]
    )

    value_stats_df = cluster.cluster_tables(
        existing_tables, store, {"locations": "city"}, rows_per_file=4
    )

    expected = [
        ("A", 1, 1, 1),
        ("Big", 100, 1, 26),
        ("É", 1, 26, 26),
        ("é", 1, 26, 26),
        (None, 2, 26, 27),
    ]
    assert collect_sorted(value_stats_df.drop("table_name")) == expected
    folder = store.current().path("locations")
    ranges = collect_sorted(store.current().read(cluster.FILE_RANGES_TABLE))
    assert [
        city
        for row in ranges
        for city in pq.read_table(f"{folder}/{row[2]}")["city"].to_pylist()
    ] == cities
    assert [row[3:] for row in (ranges[0], *ranges[-2:])] == [
        (4, "A", "Big"),
        (4, "Big", None),
        (1, None, None),
    ]
    assert collect_sorted(open_tables(spark, store.root).locations) == collect_sorted(
        existing_tables.locations
    )
