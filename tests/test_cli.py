import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    arrow_rows,
    read_parquet_with_arrow,
    collect_sorted,
    run_duckdb_sql,
    study,
    write_data_folder,
    write_page_folder,
)
from trialmart import catalog
from trialmart.cli import main
from trialmart.plans.load import LOADED_PAGES
from trialmart.sources.tables import Tables


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(catalog.queries())
    assert all(line.endswith(".") for line in lines)


def test_end_to_end_from_dump_to_sql_export(small_dir, tmp_path, capsys):
    pages_dir, store_dir, export_dir = (
        str(tmp_path / name) for name in ("pages", "store", "export")
    )
    assert (
        main(
            [
                "cohort",
                f"{small_dir}/studies.parquet",
                pages_dir,
                "--status",
                "TERMINATED",
                "--page-size",
                "5",
            ]
        )
        == 0
    )
    assert main(["load", pages_dir, store_dir]) == 0
    assert main(["audit", store_dir]) == 0
    assert (
        main(
            [
                "sql",
                store_dir,
                "SELECT DISTINCT overall_status FROM trials",
                "--csv",
                export_dir,
            ]
        )
        == 0
    )

    (part_file,) = (tmp_path / "export").rglob("*.csv")
    assert part_file.read_text() == "overall_status\nTERMINATED\n"
    assert f"1 rows in {part_file.parent}" in capsys.readouterr().out


def test_follow_pages_loads_file_names_with_special_characters(store, tmp_path):
    pages_dir = write_page_folder(
        tmp_path / "pages",
        {"page_[a] b+%20.json": [study("A")], "old.json": [study("B")]},
    )
    assert main(["follow-pages", pages_dir, store.root]) == 0
    assert collect_sorted(store.current().read(LOADED_PAGES)) == [
        ("page_[a] b+%20.json", 1, 0)
    ]


def test_merge_applies_new_records_at_same_path_and_skips_replays(store, tmp_path):
    for nct_id in "ABB":
        input_dir = write_data_folder(
            tmp_path / "inbox", studies=[(1, None, study(nct_id, sites=[{}]))]
        )
        assert main(["merge", f"{input_dir}/studies.parquet", store.root]) == 0
    assert collect_sorted(Tables.of(store.current()).locations.select("nct_id")) == [
        ("A",),
        ("B",),
    ]


def test_sponsors_are_consolidated_in_place(example_store, tmp_path):
    pq.write_table(
        pa.table({"sponsor_id_a": [1], "sponsor_id_b": [5]}), tmp_path / "pairs.parquet"
    )
    assert (
        main(["consolidate", str(tmp_path / "pairs.parquet"), example_store.root]) == 0
    )
    assert main(["audit", example_store.root]) == 0
    assert Tables.of(example_store.current()).sponsors.count() == 4
    assert read_parquet_with_arrow(f"{example_store.root}/sponsors").shape == (4, 3)


def test_tables_are_published_dumped_and_exported(spark, messy_dir, tmp_path):
    publish_dir, dump_dir, reports_dir = (
        str(tmp_path / name) for name in ("published", "dumped", "reports")
    )
    assert (
        main(
            [
                "publish",
                messy_dir,
                publish_dir,
                "--database",
                "from_the_shell",
                "--buckets",
                "0",
            ]
        )
        == 0
    )
    assert main(["delete", f"{messy_dir}/removals.parquet", publish_dir]) == 0
    assert main(["dump", publish_dir, dump_dir]) == 0
    assert main(["export", publish_dir, reports_dir, "--crlf"]) == 0

    expected_counts = arrow_rows(
        run_duckdb_sql(messy_dir, catalog.get_sql_definition("cascade_delete"))
    )
    assert all(
        spark.table(f"from_the_shell.{table}").count() == rows_after
        for table, *_, rows_after in expected_counts
    )
    assert all(file.read_bytes().endswith(b"\r\n") for file in tmp_path.rglob("*.csv"))
    assert len(list(tmp_path.rglob("*.csv"))) >= 18


def test_follow_refetches_joins_study_and_removal_streams(spark, small_dir, tmp_path):
    for table in ("studies", "removals"):
        (tmp_path / table).mkdir()
        shutil.copy(f"{small_dir}/{table}.parquet", tmp_path / table)
    folders = [str(tmp_path / name) for name in ("studies", "removals", "matches")]
    limit_args = ["--files-per-batch", "1", "--max-lateness-days", "365"]

    assert (
        main(
            [
                "follow-refetches",
                *folders,
                "--state-partitions",
                "1",
                "--salts",
                "3",
                *limit_args,
            ]
        )
        == 0
    )

    expected = run_duckdb_sql(
        small_dir, catalog.get_sql_definition("stream_removed_refetched")
    )
    assert collect_sorted(spark.read.parquet(folders[-1])) == sorted(
        arrow_rows(expected)
    )


def test_audit_exits_nonzero_on_violations(messy_dir):
    assert main(["audit", messy_dir]) == 1


@pytest.mark.parametrize(
    "arguments", [["no_such_query"], ["status_mix", "--output", "unused"]]
)
def test_query_rejects_invalid_arguments(small_dir, arguments):
    with pytest.raises(SystemExit, match=arguments[0]):
        main(["query", arguments[0], small_dir, *arguments[1:]])
