import csv
import io
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import count, desc, lit, raise_error

from tests import builders
from tests.builders import (
    make_df,
    collect_ordered,
    read_parquet_with_arrow,
    records,
    collect_sorted,
    study,
)
from tests.messy_registry import EDGE_CASE_STRINGS
from tests.worked_example import EXPECTED_REPORT_LINES
from trialmart import schemas
from trialmart.plans.dashboard import load_and_export, update_dashboard
from trialmart.plans.export import export_reports, export_result
from trialmart.reports import DASHBOARD_FILES, geography, inputs, overview, sponsors
from trialmart.sources.csv_files import read_csv, write_csv_file
from trialmart.sources.tables import Tables, open_tables


def read_csv_rows(path):
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_dashboard_files_match_worked_example(example_store, tmp_path):
    reports_dir = tmp_path / "new" / "reports"
    outcomes = load_and_export(
        str(tmp_path / "no pages"), example_store, str(reports_dir), reuse_tables=True
    )

    lines_by_report = {
        path.name[:4]: path.read_text(encoding="utf-8").splitlines()
        for path in reports_dir.iterdir()
    }
    assert {
        report_id: lines[1:] for report_id, lines in lines_by_report.items()
    } == EXPECTED_REPORT_LINES
    assert lines_by_report["q2_2"] == [
        "sponsor_name,sponsor_class,total_trials,completed_trials,terminated_trials,completion_rate_pct"
    ]
    assert [outcome.row_count for outcome in outcomes] == [
        len(lines) for lines in EXPECTED_REPORT_LINES.values()
    ]
    assert not any(outcome.error for outcome in outcomes)


def test_dashboard_update_diffs_old_and_new_reports_and_is_idempotent(
    spark, example, store, tmp_path
):
    studies_df = records(
        spark,
        study("NCT07", start="2020", sites=[{"country": 'Côte, "A"'}] * 2),
        study(""),
    )
    removals_df = make_df(spark, "removals", [(1, None, "trial", "NCT01")])
    for _ in range(2):
        diff_df = update_dashboard(
            Tables.of(example),
            studies_df,
            removals_df,
            store,
            str(tmp_path / "reports"),
        )
        assert [
            row[1:]
            for row in collect_sorted(diff_df.filter("file_name RLIKE 'q1_1|q4'"))
        ] == [
            (1, "4|2|1|1|63", "4|1|1|1|25", True),
            (1, "United States|2|4", 'Côte, "A"|1|2', True),
            (2, "France|1|1", "United States|1|1", True),
            (1, "Ohio|1|1", None, True),
            (2, "Texas|1|2", None, True),
            (1, "INDUSTRY|2|2|1.00", "INDUSTRY|0|1|0.00", True),
            (2, "OTHER|1|1|1.00", "OTHER|1|1|1.00", False),
        ]
        assert diff_df.filter("new_record = '2020||1'").count() == 1
    assert len(read_csv_rows(tmp_path / "reports" / "q4_2_trials_by_us_state.csv")) == 1
    stored_tables = {
        name: read_parquet_with_arrow(f"{store.root}/{name}")
        for name in schemas.TABLE_SCHEMAS
    }
    assert all(
        table.column_names == schemas.column_names(name)
        for name, table in stored_tables.items()
    )
    assert sorted(stored_tables["trials"]["nct_id"].to_pylist()) == [
        f"NCT0{number}" for number in range(2, 8)
    ]


def test_export_materializes_shared_inputs_once_and_matches_standalone_reports(
    spark, messy_dir, tmp_path, monkeypatch
):
    tables = open_tables(spark, messy_dir)
    materialized_inputs = []
    original_materialize = inputs.materialize
    monkeypatch.setattr(
        inputs,
        "materialize",
        lambda df: materialized_inputs.append(df.columns[-1])
        or original_materialize(df),
    )

    export_reports(spark, tables, str(tmp_path / "lf"))
    assert sorted(materialized_inputs) == ["count", "duration_days", "enrolled"]
    export_reports(spark, tables, str(tmp_path / "crlf"), crlf=True)

    for file_name, report in DASHBOARD_FILES.items():
        header, *csv_rows = read_csv_rows(tmp_path / "lf" / file_name)
        for csv_row, row in zip(csv_rows, report(tables).collect(), strict=True):
            assert all(
                text == "" if value is None else type(value)(text) == value
                for text, value in zip(csv_row, row)
            )
        csv.writer(expected := io.StringIO()).writerows([header, *csv_rows])
        assert (
            tmp_path / "crlf" / file_name
        ).read_bytes() == expected.getvalue().encode()


def test_shared_aggregates_match_standalone_reports_for_nulls_duplicates_and_custom_filters(
    spark,
):
    start_months = [("A", 1), ("A", 1), ("B", 9), (None, 1)]
    us = "United States"
    states_by_trial = {
        "A": ["Ohio", "Ohio", "", None],
        "B": ["Georgia"],
        None: ["Ohio"],
        "Z": ["Utah"],
    }
    sites = [
        (nct_id, state, us)
        for nct_id, states in states_by_trial.items()
        for state in states
    ]
    sites += [("A", "Tbilisi", "Georgia"), ("B", "Ohio", None)]
    base_tables = builders.tables(
        spark,
        trials=[
            {"nct_id": nct_id, "start_date": date(2020, month, 1)}
            for nct_id, month in start_months
        ],
        sponsors=[(1, "Acme", "NIH")],
        locations=[
            {"nct_id": nct_id, "state": state, "country": country}
            for nct_id, state, country in sites
        ],
        trial_sponsors=[("A", 1, "LEAD"), ("B", 1, "LEAD"), (None, 1, "LEAD")],
    )
    expected = {
        geography.sites_by_country: [(us, 2, 5), ("Georgia", 1, 1)],
        geography.sites_by_state: [("", 1, 1), ("Georgia", 1, 1), ("Ohio", 1, 2)],
        geography.class_reach: [("NIH", 2, 2, 1.5)],
        overview.starts_by_year_phase: [(2020, None, 4)],
        partial(geography.sites_by_state, country="Georgia"): [("Tbilisi", 1, 1)],
        partial(geography.sites_by_country, since=date(2020, 6, 1)): [(us, 1, 1)],
        partial(overview.starts_by_year_phase, before=date(2020, 6, 1)): [
            (2020, None, 3)
        ],
    }
    for tables in (base_tables, inputs.SharedTables(base_tables)):
        assert {
            report: collect_ordered(report(tables)) for report in expected
        } == expected


def test_shared_input_failure_affects_only_dependent_reports(spark, example, tmp_path):
    base_tables = Tables.of(example)
    failing_df = base_tables.trial_sponsors.filter(
        raise_error(lit("boom")).cast("boolean")
    )
    tables = Tables(
        lambda name: failing_df if name == "trial_sponsors" else base_tables[name]
    )
    failed_reports = [
        outcome.file_name[:4]
        for outcome in export_reports(spark, tables, str(tmp_path))
        if outcome.error
    ]
    assert failed_reports == ["q2_1", "q2_2", "q2_3", "q4_3"]


def test_export_refuses_to_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    with pytest.raises(FileExistsError, match="not written by this job"):
        export_result(spark.range(1), str(tmp_path))


def test_report_filters_and_limits_are_configurable(example):
    tables = Tables.of(example)
    assert collect_ordered(sponsors.top_sponsors(tables, min_trials=1, size=3)) == [
        ("Acme Inc", "INDUSTRY", 2, 1, 1, 50.0),
        ("Beta Co", "INDUSTRY", 1, 1, 0, 100.0),
        ("No Class", None, 1, 0, 0, None),
    ]
    assert collect_ordered(geography.sites_by_state(tables, country="France")) == []


def test_failed_report_keeps_previous_file_and_does_not_block_other_reports(
    spark, example, tmp_path
):
    reports = {
        "broken.csv": lambda tables: tables.trials.select(
            raise_error(lit("boom")).cast("string")
        ),
        "sound.csv": lambda tables: tables.trials.agg(count("*").alias("trials")),
    }
    for name in [*reports, "unrelated.csv"]:
        (tmp_path / name).write_text("old\n")

    failed_outcome, successful_outcome = export_reports(
        spark, Tables.of(example), str(tmp_path), reports
    )

    assert failed_outcome.row_count is None and "boom" in failed_outcome.error
    assert successful_outcome == ("sound.csv", 1, None)
    files = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert files == {
        "broken.csv": "old\n",
        "sound.csv": "trials\n6\n",
        "unrelated.csv": "old\n",
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_case_strings_round_trip_through_multi_file_export(spark, tmp_path):
    rows = list(
        enumerate([*EDGE_CASE_STRINGS, "\x00", "\ufeffmark", "\r", "x" * 20_000] * 10)
    )
    result_df = (
        make_df(spark, "number INT, text STRING", rows[::-1])
        .select("text", "number")
        .orderBy("number")
    )

    export = export_result(result_df, str(tmp_path))

    parts = [read_csv_rows(path) for path in sorted(Path(export.folder).glob("*.csv"))]
    assert export.row_count == len(rows) and len(parts) > 1
    assert all(part[0] == ["text", "number"] for part in parts)
    assert [record for part in parts for record in part[1:]] == [
        [text or "", str(number)] for number, text in rows
    ]
    round_trip_df = read_csv(spark, export.folder, result_df.schema).select(
        "number", "text"
    )
    assert collect_sorted(round_trip_df) == [
        (number, text or None) for number, text in rows
    ]

    empty_export = export_result(result_df.filter("number < 0"), str(tmp_path))
    assert empty_export.folder == export.folder == str(tmp_path / "csv")
    assert [
        read_csv_rows(path) for path in Path(empty_export.folder).glob("*.csv")
    ] == [[["text", "number"]]]


@pytest.mark.usefixtures("like_a_cluster")
def test_single_file_csv_preserves_row_order_and_empty_single_column_rows(
    spark, tmp_path
):
    texts = [None, "", *(f"{number:03d}" for number in range(100))]
    result_df = make_df(spark, "text STRING", [(text,) for text in texts]).orderBy(
        desc("text")
    )
    assert write_csv_file(result_df, str(tmp_path / "one.csv")) == len(texts)
    assert read_csv_rows(tmp_path / "one.csv") == [
        ["text"],
        *([text or ""] for text in reversed(texts)),
    ]
