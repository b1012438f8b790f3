import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    list_data_files,
    read_parquet_with_arrow,
    collect_sorted,
    settings,
    study,
    write_page_folder,
)
from tests.worked_example import CONDITIONS, PAGES, SPONSORS, US
from trialmart import schemas
from trialmart.plans import load, upkeep
from trialmart.sources.pages import list_pages, read_pages
from trialmart.sources.tables import Tables
from trialmart.streaming.page_feed import follow_pages


def collect_tables(version):
    return {name: collect_sorted(df) for name, df in Tables.of(version).items()}


def collect_with_natural_keys(version):
    """Collect the six tables with surrogate keys dropped or replaced by natural keys."""
    tables = collect_tables(version)
    sponsors = {
        sponsor_id: tuple(attributes) for sponsor_id, *attributes in tables["sponsors"]
    }
    conditions = dict(tables["conditions"])
    return [
        tables["trials"],
        sorted(row[1:] for row in tables["sponsors"]),
        sorted(conditions.values()),
        sorted(repr(row[1:]) for row in tables["locations"]),
        sorted(
            (nct_id, sponsors[sponsor_id][0], role)
            for nct_id, sponsor_id, role in tables["trial_sponsors"]
        ),
        sorted(
            (nct_id, conditions[condition_id])
            for nct_id, condition_id in tables["trial_conditions"]
        ),
    ]


def test_trials_are_deduplicated_keeping_first_record(example):
    trials_df = Tables.of(example).trials.select(
        "nct_id", "overall_status", "phase", "start_date", "has_results"
    )
    assert collect_sorted(trials_df) == [
        ("NCT01", "COMPLETED", "PHASE3", date(2015, 1, 1), True),
        ("NCT02", "TERMINATED", "PHASE2", date(2015, 6, 1), False),
        ("NCT03", "COMPLETED", "PHASE3", date(2010, 1, 1), False),
        ("NCT04", "COMPLETED", "PHASE2", date(2009, 12, 31), False),
        ("NCT05", "RECRUITING", None, date(2026, 1, 1), None),
        ("NCT06", None, None, None, False),
    ]


def test_all_records_populate_dimension_bridge_and_location_tables(example):
    tables = Tables.of(example)
    assert collect_sorted(tables.sponsors) == SPONSORS
    assert collect_sorted(tables.conditions) == CONDITIONS
    assert collect_sorted(
        tables.trial_sponsors.filter("nct_id IN ('NCT01', 'NCT03')")
    ) == [
        ("NCT01", 1, "LEAD"),
        ("NCT01", 2, "COLLABORATOR"),
        ("NCT01", 4, "COLLABORATOR"),
        ("NCT01", 5, "LEAD"),
        ("NCT03", 2, "COLLABORATOR"),
        ("NCT03", 2, "LEAD"),
    ]
    assert collect_sorted(tables.trial_conditions.filter("nct_id = 'NCT01'")) == [
        ("NCT01", 1),
        ("NCT01", 2),
        ("NCT01", 4),
    ]
    assert collect_sorted(
        tables.locations.select("location_id", "nct_id", "country")
    ) == [
        (1, "NCT01", US),
        (2, "NCT01", US),
        (3, "NCT01", "France"),
        (4, "NCT02", None),
        (5, "NCT03", US),
        (6, "NCT04", "Japan"),
        (7, "NCT01", US),
    ]


def test_load_records_pages_totals_and_rejects(example):
    assert collect_sorted(example.read(load.LOADED_PAGES)) == [
        ("page_0001.json", 4, 1),
        ("page_0002.json", 3, 0),
    ]
    assert (
        example.marks.items()
        >= {"files_found": 2, "total_loaded": 7, "total_skipped": 1}.items()
    )
    assert collect_sorted(example.read(load.REJECTS).drop("raw_json")) == [
        ("page_0001.json", 3, "missing_id", None)
    ]


def test_full_refresh_overwrites_tables_and_can_drop_duplicates(
    spark, example_store, tmp_path
):
    first = study("NCT9", lead=("New", None), sites=[{}])
    duplicate = study("NCT9", lead=("Newer", None), sites=[{}])
    pages_df = read_pages(
        spark,
        write_page_folder(tmp_path / "pages", {"page_0001.json": [first, duplicate]}),
    )

    refreshed = collect_tables(
        load.full_refresh(pages_df, example_store, drop_repeats=True)
    )

    assert [trial[0] for trial in refreshed["trials"]] == ["NCT9"]
    assert refreshed["sponsors"] == [(1, "New", None)]
    assert refreshed["locations"] == [(1, "NCT9", None, None, None, None, None)]
    assert refreshed["conditions"] == refreshed["trial_conditions"] == []
    for name, rows in refreshed.items():
        on_disk = read_parquet_with_arrow(f"{example_store.root}/{name}")
        assert (on_disk.column_names, on_disk.num_rows) == (
            schemas.column_names(name),
            len(rows),
        )


def test_provenance_is_stored_in_separate_tables(example):
    assert dict(example.read("trial_pages").collect()) == {
        f"NCT0{number}": "page_0001.json" if number < 5 else "page_0002.json"
        for number in range(1, 7)
    }
    assert [
        sponsor_id for sponsor_id, _ in collect_sorted(example.read("sponsor_pages"))
    ] == [row[0] for row in SPONSORS]


def test_surrogate_keys_do_not_depend_on_codegen(spark, example, example_pages, store):
    no_codegen_conf = {
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    }
    with settings(spark, no_codegen_conf):
        loaded = load.full_refresh(
            read_pages(spark, example_pages).repartition(3), store
        )
    assert collect_tables(loaded) == collect_tables(example)


@pytest.mark.usefixtures("like_a_cluster")
def test_resumed_load_matches_uninterrupted_load(
    spark, example, example_pages, store, monkeypatch
):
    pages_df = list_pages(spark, example_pages)
    stage_pages = load.stage_pages
    staged_files = []

    def fail_after_staging_second_batch(draft, batch_df):
        stage_pages(draft, batch_df)
        staged_files.extend(row.file_name for row in batch_df.collect())
        if len(staged_files) == 2:
            raise InterruptedError

    monkeypatch.setattr(load, "stage_pages", fail_after_staging_second_batch)
    with pytest.raises(InterruptedError):
        load.resume(pages_df, store, pages_per_commit=1)
    assert Tables.of(store.current()).locations.count() == 6

    final_version = load.resume(pages_df, store, pages_per_commit=1)
    assert collect_tables(final_version) == collect_tables(example)
    assert final_version.marks == example.marks
    assert load.resume(pages_df, store) == final_version
    assert staged_files == ["page_0001.json", "page_0002.json", "page_0002.json"]


@pytest.mark.usefixtures("like_a_cluster")
def test_already_loaded_pages_are_skipped_above_broadcast_limit(
    spark, example, example_pages, store, monkeypatch
):
    monkeypatch.setattr(load, "MAX_BROADCAST_NAMES", 0)
    pages_df = read_pages(spark, example_pages)
    load.full_refresh(pages_df.filter("file_name = 'page_0001.json'"), store)
    draft = store.draft()
    load.stage_pages(draft, pages_df)
    final_version = draft.commit()
    assert (collect_tables(final_version), final_version.marks) == (
        collect_tables(example),
        example.marks,
    )


def test_file_name_filter_prunes_files_before_reading(spark, tmp_path):
    pages_df = read_pages(
        spark, write_page_folder(tmp_path, {"page_1.json": [], "page_2.json": []})
    )
    (tmp_path / "page_2.json").unlink()
    assert collect_sorted(
        pages_df.filter(col("file_name").between("page_0.json", "page_1.json"))
    ) == [("page_1.json", "[]")]


def test_reads_pages_from_subfolders_with_glob(spark, tmp_path):
    write_page_folder(tmp_path / "a", {"page_1.json": []})
    write_page_folder(tmp_path / "b", {"page_2.json": "", "other.json": ""})
    write_page_folder(tmp_path / "_unfinished", {"page_3.json": []})
    write_page_folder(tmp_path / "b" / "page_4.json", {"page_5.json": "[ ]"})
    assert collect_sorted(read_pages(spark, f"{tmp_path}/*")) == [
        ("page_1.json", "[]"),
        ("page_2.json", ""),
    ]
    assert collect_sorted(
        list_pages(spark, f"{tmp_path}/*/page_*/").select("file_name", "size")
    ) == [("page_5.json", 3)]
    assert read_pages(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_pages(spark, f"{tmp_path}/mistyped")


def test_loads_pages_from_hadoop_only_filesystem(spark, example, store, tmp_path):
    write_page_folder(tmp_path / "pages", {**PAGES, "page_9 +%20.json": ""})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.landing.link./pages", (tmp_path / "pages").as_uri()
    )

    loaded = load.resume(list_pages(spark, "viewfs://landing/pages"), store)

    assert collect_tables(loaded) == collect_tables(example)
    assert collect_sorted(loaded.read(load.LOADED_PAGES))[-1] == (
        "page_9 +%20.json",
        0,
        1,
    )


def test_pages_are_listed_on_executors_and_partitioned_by_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("trialmart.sources.pages.BYTES_PER_TASK", 2**20)
    folder = write_page_folder(
        tmp_path, {f"page_{number}.json": " " * 2**17 for number in range(400)}
    )
    pages_df = read_pages(spark, folder)
    assert not any(name.endswith(".json") for name in pages_df.inputFiles())
    assert pages_df.rdd.getNumPartitions() == max(
        100, spark.sparkContext.defaultParallelism
    )


def test_streaming_out_of_order_pages_matches_batch_load(
    spark, example, store, tmp_path
):
    folder = write_page_folder(
        tmp_path / "pages", {"page_0002.json": PAGES["page_0002.json"]}
    )
    follow_pages(folder, store).awaitTermination()
    initial_sponsors = collect_sorted(Tables.of(store.current()).sponsors)
    assert (2, "Old Lab", "FED") in initial_sponsors

    write_page_folder(
        folder, {"page_0001.json": PAGES["page_0001.json"], "page_0003.json": ""}
    )
    os.utime(f"{folder}/page_0001.json", (0, 0))
    follow_pages(folder, store).awaitTermination()

    final = store.current()
    assert collect_with_natural_keys(final) == collect_with_natural_keys(example)
    assert [row[:2] for row in collect_sorted(Tables.of(final).sponsors)[:3]] == [
        row[:2] for row in initial_sponsors
    ]
    assert collect_sorted(final.read(load.REJECTS).select("reason")) == [
        ("bad_page",),
        ("missing_id",),
    ]
    assert collect_sorted(final.read("trial_pages")) == collect_sorted(
        example.read("trial_pages")
    )
    assert read_parquet_with_arrow(final.path("trials")).num_rows == 6

    before_compaction = collect_tables(final)
    compacted = upkeep.compact(replace(store, buckets=1))
    assert collect_tables(compacted) == before_compaction
    assert all(
        len(file_names) == 1 for file_names in list_data_files(compacted).values()
    )
