"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    make_df,
    get_physical_plan,
    settings,
    study,
    tables,
    write_page_folder,
)
from trialmart import catalog
from trialmart.analytics import names
from trialmart.codes import ANALYSIS_START
from trialmart.ingest import normalize, responses, validation
from trialmart.maintenance import consolidation
from trialmart.plans import export, load, upkeep
from trialmart.reports import inputs
from trialmart.sources.pages import read_page_archive, read_pages
from trialmart.sources.scratch import materialize
from trialmart.sources.tables import Tables, open_tables, read_table

QUERIES = catalog.queries()


def get_query_plan(spark, name, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        return get_physical_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize("name", catalog.queries("reports"))
def test_reports_push_down_date_filter_and_prune_text_columns(spark, small_dir, name):
    plan = get_query_plan(spark, name, small_dir)
    assert "GreaterThanOrEqual(start_date,2010-01-01)" in plan
    assert not re.search("brief_title|facility_name|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "table_trials",
        "unnest_sponsors",
        "unnest_conditions",
        "cohort_size",
        "resolve_phase",
    ],
)
def test_unused_site_lists_are_pruned_from_read_schema(spark, small_dir, name):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", get_query_plan(spark, name, small_dir)
    )
    assert "contactsLocationsModule" not in read_schema


@pytest.mark.parametrize(
    "name", ["top_facilities", "condition_leaders", "stop_reason_terms"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, small_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial", get_query_plan(spark, name, small_dir)
    )


def test_each_study_is_parsed_once(spark, small_dir):
    assert (
        get_query_plan(spark, "load_summary", small_dir).count(
            "(columnNameOfCorruptRecord,"
        )
        == 1
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("class_reach", 10), ("sponsor_portfolio", 10), ("top_conditions", 4)],
)
def test_plans_avoid_expand_and_stay_within_shuffle_limit(
    spark, small_dir, name, shuffles
):
    plan = get_query_plan(spark, name, small_dir)
    assert "Expand" not in plan
    assert len(re.findall(r"\bExchange ", plan)) <= shuffles


@pytest.mark.usefixtures("like_a_cluster")
def test_locations_query_has_one_shuffle_and_no_join(spark, small_dir):
    plan = get_query_plan(spark, "table_locations", small_dir)
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.usefixtures("like_a_cluster")
def test_page_sites_and_response_bodies_are_not_shuffled(spark, small_dir):
    validated_df = materialize(
        validation.validate_pages(read_page_archive(spark, small_dir))
    )
    sites_df = normalize.locations_of_pages(
        validation.get_loadable_records(validated_df)
    )
    for df in (
        sites_df,
        responses.select_saved_pages(
            read_table(spark, small_dir, "api_responses")
        ).bodies,
    ):
        streamed_side, _ = get_physical_plan(df).split("BroadcastExchange")
        assert "FileScan" in streamed_side and "Exchange" not in streamed_side
    assert sorted(sites_df.collect()) == sorted(
        normalize.locations(validation.get_loadable_records(validated_df)).collect()
    )


def test_trial_files_are_sorted_by_start_date(example):
    for file in Path(example.path("trials")).glob("*.parquet"):
        start_dates = pq.read_table(file)["start_date"].drop_null().to_pylist()
        assert start_dates == sorted(start_dates)


@pytest.mark.usefixtures("like_a_cluster")
def test_page_files_are_read_once_and_not_shuffled(spark, example_pages):
    plan = get_physical_plan(
        validation.validate_pages(read_pages(spark, example_pages))
    )
    plan_after_read, _ = plan.split("ArrowEvalPython")
    assert "sites_before" in plan_after_read and "Exchange" not in plan_after_read


@pytest.mark.usefixtures("like_a_cluster")
def test_stored_trials_join_link_tables_without_shuffle(example):
    stored = Tables.of(example)
    plan = get_physical_plan(
        stored.trials.join(stored.trial_sponsors, "nct_id").join(
            stored.trial_conditions, "nct_id"
        )
    )
    assert plan.count("SortMergeJoin") == 2 and "Exchange" not in plan


def shuffles_before_join(plan, folder, shuffled=False):
    """Return whether any scan of `folder` is shuffled before a join has filtered its rows."""
    if plan.nodeName().startswith("Scan parquet"):
        return shuffled and folder in plan.relation().location().rootPaths().toString()
    shuffled = plan.nodeName() == "Exchange" or (
        shuffled and "Join" not in plan.nodeName()
    )
    return any(
        shuffles_before_join(plan.children().apply(n), folder, shuffled)
        for n in range(plan.children().size())
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("bound", [1, load.MAX_BROADCAST_NAMES])
def test_incremental_page_load_does_not_shuffle_existing_tables(
    spark, example_store, tmp_path, monkeypatch, bound
):
    monkeypatch.setattr(load, "MAX_BROADCAST_NAMES", bound)
    studies = [
        study(f"NCT{number:02d}", lead=("Acme Inc", "NIH"), conditions=["New"])
        for number in range(1000)
    ]
    pages = read_pages(
        spark, write_page_folder(tmp_path / "pages", {"page_0000.json": studies})
    )
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    shuffle_partitions = str(example_store.current().tables["trials"] + 1)
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": shuffle_partitions,
        },
    ):
        load.stage_pages(example_store.draft(), pages)

    def is_shuffled(table):
        return any(
            shuffles_before_join(plan, f"{example_store.root}/{table}")
            for plan in plans
        )

    assert list(filter(is_shuffled, example_store.current().tables)) == []


def count_scans(plans, path):
    return sum(plan.count(f"{path}]") for plan in plans)


def test_export_scans_locations_once(spark, messy_dir, tmp_path, action_plans):
    export.require_success(
        export.export_reports(spark, open_tables(spark, messy_dir), str(tmp_path))
    )
    assert count_scans(action_plans, "locations.parquet") == 1
    assert count_scans(action_plans, "trials.parquet") == 4


@pytest.mark.usefixtures("like_a_cluster")
def test_shared_site_counts_reuse_join_sort_order(spark, messy_dir, action_plans):
    inputs.count_sites_by_trial_country(
        inputs.SharedTables(open_tables(spark, messy_dir)), ANALYSIS_START
    )
    plan_after_join, _ = action_plans[-1].split("SortMergeJoin")
    assert "Sort" not in plan_after_join


def test_shared_trial_counts_are_not_grouped_by_day(spark):
    stored = tables(
        spark,
        trials=[
            {"nct_id": f"T{day}", "start_date": date(2020, 1, day)}
            for day in range(1, 32)
        ],
    )
    assert (
        inputs.trial_tallies(inputs.SharedTables(stored), ANALYSIS_START).count() == 1
    )


def test_merge_scans_delivery_once(spark, messy_dir, store, action_plans):
    upkeep.merge_delivery(read_table(spark, messy_dir, "studies"), store)
    assert count_scans(action_plans, "studies.parquet") == 1


@pytest.mark.parametrize(
    ("stored", "arriving", "narrowed"),
    [(False, 1, True), (False, 50, False), (True, 50, True)],
)
def test_table_is_prefiltered_only_when_it_can_avoid_a_shuffle(
    spark, store, stored, arriving, narrowed
):
    draft = store.draft()
    upkeep.stage_table_copies(
        draft, tables(spark, trials=[(f"T{number}",) for number in range(100)])
    )
    if stored:
        draft.commit()
        draft = store.draft()
    draft.expect_trials(arriving)
    assert draft.matching(
        "trials", make_df(spark, "nct_id STRING", [("T7",)])
    ).count() == (1 if narrowed else 100)


@pytest.mark.usefixtures("like_a_cluster")
def test_sponsor_name_variants_are_generated_once(spark, action_plans):
    names.find_similar_sponsor_names(
        tables(spark, sponsors=[(1, "Acme"), (2, "Acne")])
    ).collect()
    assert (
        len(
            re.findall(
                r"explode\(sequence\(\d, length\(match_key", "".join(action_plans)
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    ("merged", "join"), [(10, "BroadcastHashJoin"), (50_000, "SortMergeJoin")]
)
def test_links_are_shuffled_by_sponsor_only_if_many_sponsors_merge(spark, merged, join):
    survivor_id_expr = f"IF(id < {merged}, 0, id) AS survivor_id"
    survivors_df = materialize(
        spark.range(50_000).selectExpr(
            "id AS sponsor_id", survivor_id_expr, "'NIH' AS survivor_class"
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        remapped_df = consolidation.merge_duplicate_sponsors(
            tables(spark, trial_sponsors=[("A", 7)]), survivors_df
        )["trial_sponsors"]
        assert (
            join in get_physical_plan(remapped_df)
            and remapped_df.first().sponsor_id == 0
        )
