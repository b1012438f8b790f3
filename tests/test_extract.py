import json
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.builders import make_df, records, collect_sorted, study
from trialmart.ingest.cohort import Cohort, members
from trialmart.plans.extract import extract_cohort, extract_runs
from trialmart.sources.files import write_text_files
from trialmart.sources.pages import read_page_tree, read_pages


def response(run_id, page_no, studies, token="more", attempt=1, status=200):
    return (
        run_id,
        page_no,
        attempt,
        None,
        None,
        status,
        json.dumps({"studies": studies, "nextPageToken": token}),
    )


def read_json_files(folder):
    paths = (
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and path.name != "_EDITION"
    )
    return {
        str(path.relative_to(folder)): json.loads(path.read_text(encoding="utf-8"))
        for path in paths
    }


def drop_null_fields(value):
    if isinstance(value, dict):
        return {
            key: drop_null_fields(member)
            for key, member in value.items()
            if member is not None
        }
    return (
        [drop_null_fields(entry) for entry in value]
        if isinstance(value, list)
        else value
    )


def test_extract_runs_writes_pages_unchanged_until_pagination_ends(spark, tmp_path):
    edge_case_studies = [
        study("é\U0001f9ec", title='"a"\\\n', extra={"n": [1.5, 10**30, None]}),
        None,
        "12",
        "{}",
        12,
        [],
    ]
    responses = [
        response(1, 1, ["refused"], status=503),
        response(1, 1, edge_case_studies, attempt=2),
        response(1, 1, ["too late"], attempt=3),
        *[response(1, 2, [2], token="")] * 2,
        response(1, 3, ["after the end"]),
        response(2, 1, None),
        response(2, 2, []),
        response(3, 1, [1]),
        response(3, 3, ["after a gap"]),
        response(4, 2, ["no first page"]),
    ]

    for _ in range(2):
        assert collect_sorted(
            extract_runs(make_df(spark, "api_responses", responses), str(tmp_path))
        ) == [
            (1, "page_0001.json", 6, "complete"),
            (1, "page_0002.json", 1, "complete"),
            (2, "page_0001.json", 0, "empty_page"),
            (3, "page_0001.json", 1, "failed"),
        ]
        assert read_json_files(tmp_path) == {
            "run_1/page_0001.json": edge_case_studies,
            "run_1/page_0002.json": [2],
            "run_2/page_0001.json": [],
            "run_3/page_0001.json": [1],
        }


def test_extract_runs_preserves_numeric_literals(spark, tmp_path):
    studies_json = '[{"long":0.12345678901234567890123,"huge":1e400},1.50]'
    responses = [
        (1, 1, 1, None, None, 200, f'{{"took": 0.10, "studies": {studies_json}}}')
    ]
    extract_runs(make_df(spark, "api_responses", responses), str(tmp_path))
    assert (tmp_path / "run_1" / "page_0001.json").read_text() == studies_json


@pytest.mark.usefixtures("like_a_cluster")
def test_cohort_pages_contain_exactly_the_matching_studies(spark, tmp_path):
    matching_fields = {
        "phases": ["PHASE3", "PHASE4"],
        "conditions": [None, "CANCER"],
        "sites": [None, {}],
    }
    matching_studies = [
        study(nct_id, **matching_fields)
        for nct_id in (None, "E", "D", "C", "B", "A", "E")
    ]
    studies_df = records(
        spark,
        None,
        *matching_studies[:3],
        study("X", phases=["PHASE1"], conditions=["cancer"]),
        *matching_studies[3:],
    )

    pages_dir = extract_cohort(studies_df, str(tmp_path), Cohort(), page_size=3)
    expected = drop_null_fields(matching_studies)
    assert read_json_files(pages_dir) == {
        "page_0001.json": expected[:3],
        "page_0002.json": expected[3:6],
        "page_0003.json": expected[6:],
    }

    extract_cohort(studies_df, str(tmp_path), Cohort(term="asthma"))
    assert collect_sorted(read_pages(spark, str(tmp_path))) == [
        ("page_0001.json", "[]")
    ]
    assert read_json_files(tmp_path / "page_files") == {"page_0001.json": []}
    assert read_page_tree(spark, str(tmp_path)).count() == 1


def test_cohort_term_matches_literally_and_other_filters_are_optional(spark):
    studies_df = records(
        spark,
        study("A", conditions=["x", "Stage (I.)+", "stage (i.)+"]),
        study("B", conditions=["Stage II"]),
    )
    assert collect_sorted(members(studies_df, Cohort("(i.)+", phases=()))) == [
        (10, "A", "Stage (I.)+")
    ]


def test_write_text_files_does_not_uri_decode_folder_names(spark, tmp_path):
    folder = tmp_path / "a b+%20#1"
    assert (
        write_text_files(
            make_df(spark, "path STRING, body STRING", [("page_1.json", "[]")]),
            str(folder),
        )
        == 1
    )
    assert read_json_files(tmp_path) == {f"{folder.name}/page_1.json": []}


def test_write_text_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="outside the output folder"):
        write_text_files(
            make_df(spark, "path STRING, body STRING", [("../escaped", "")]),
            str(tmp_path / "pages"),
        )
    assert not (tmp_path / "escaped").exists()
