"""Test the raw ingest queries against hand-computed results. All studies are synthetic, some deliberately malformed."""

import json

import pytest

from tests.builders import collect_sorted, study, write_data_folder
from trialmart.ingest import queries


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, studies=(), pages=(), log=()):
        folder = write_data_folder(
            tmp_path,
            studies=[
                (number, None, record) for number, record in enumerate(studies, 1)
            ][::-1],
            page_files=[
                (name, None, body if isinstance(body, str) else json.dumps(body))
                for name, body in pages
            ],
            api_responses=[
                (*request, None, None, status, json.dumps(body))
                for *request, status, body in log
            ],
        )
        return collect_sorted(query(spark, folder))

    return run_query


REQUEST_LOG = [
    (1, 1, 1, 500, {"studies": [study("refused")]}),
    *[
        (
            1,
            1,
            2,
            200,
            {
                "studies": [study("A", enrollment="many"), None],
                "totalCount": 5,
                "nextPageToken": "t",
            },
        )
    ]
    * 2,
    (1, 1, 3, 200, {"studies": [study("Z")], "totalCount": "9"}),
    (1, 3, 1, 200, {"studies": [study("A"), study("")]}),
    (2, 1, 1, 200, [study("no object")]),
    (2, 2, 1, 200, {"studies": "[1]"}),
]
PAGES = [
    (
        "page_9999.json",
        [study("A", lead=("Acme.", None), conditions=["x", "X", ""]), 7],
    ),
    (
        "page_10000.json",
        [
            study("A", lead=(" Acme", None), conditions=["x"]),
            study(None, conditions=["lost"]),
        ],
    ),
    ("page_1.json", "[{"),
    ("page_2.json", []),
    ("Page_3.json", [study("ignored")]),
]


def test_scan_responses_explodes_and_deduplicates_successful_responses(run):
    assert run(queries.scan_responses, log=REQUEST_LOG) == [
        (1, 1, 2, 1, 5, "t", "A"),
        (1, 1, 2, 2, 5, "t", None),
        (1, 1, 3, 1, 0, None, "Z"),
        (1, 3, 1, 1, 0, None, "A"),
        (1, 3, 1, 2, 0, None, ""),
    ]


def test_reconcile_extracts_uses_first_successful_responses(run):
    assert run(queries.reconcile_extracts, log=REQUEST_LOG) == [
        (1, 4, 1, 2, 5, 4, 1, 4),
        (2, 2, 1, 1, None, 0, 0, None),
    ]


def test_scan_pages_orders_by_file_name(run):
    assert run(queries.scan_pages, pages=PAGES) == [
        ("page_10000.json", 1, 1, "A"),
        ("page_10000.json", 2, 2, None),
        ("page_9999.json", 1, 3, "A"),
        ("page_9999.json", 2, 4, None),
    ]


def test_load_summary_counts_names_from_loaded_studies_only(run):
    assert run(queries.load_summary, pages=PAGES) == [(4, 2, 3, 1, 2)]


def test_schema_drift_reports_two_levels_of_keys_by_type(run):
    pages = [
        (
            "page_2.json",
            [
                {
                    "protocolSection": {"statusModule": [], "new": {"deep": 1}},
                    "hasResults": None,
                },
                "{}",
            ],
        )
    ]
    pages += [
        (
            "page_1.json",
            [{"protocolSection": "{}", "hasResults": None, "HasResults": 1.5}],
        )
    ]
    assert run(queries.schema_drift, pages=pages) == [
        ("HasResults", "number", 1, "page_1.json", False),
        ("hasResults", "null", 2, "page_1.json", True),
        ("protocolSection", "object", 1, "page_2.json", True),
        ("protocolSection", "string", 1, "page_1.json", True),
        ("protocolSection.new", "object", 1, "page_2.json", False),
        ("protocolSection.statusModule", "array", 1, "page_2.json", True),
    ]


def test_study_profile_preserves_raw_values(run):
    arrays = {
        "phases": ["P", None, "P"],
        "collaborators": [("B.", None), None, ("", None)],
        "conditions": [" x"],
    }
    site = {"facility": "F", "city": "Lyon", "country": "France"}
    full = study(
        " a",
        title="T",
        status="S",
        start="2020-13",
        enrollment=0,
        lead=(" L.", "NIH"),
        sites=[site],
        **arrays
    )
    empty_fields = (None, None, None, "", None, None, None, None, "", "")
    assert run(queries.study_profile, [full, None, study(sites=[None, site])]) == [
        (
            1,
            " a",
            "T",
            "S",
            "P|P",
            0,
            "2020-13",
            " L.",
            "NIH",
            "B.|",
            " x",
            1,
            "F",
            "Lyon",
            "France",
        ),
        (2, *empty_fields, 0, None, None, None),
        (3, *empty_fields, 2, None, None, None),
    ]


def test_primary_intervention_is_first_element_even_if_null(run):
    studies = [
        study(interventions=[("DRUG", "A"), None, ("OTHER", "B")]),
        study(interventions=[None, ("DRUG", "A")]),
    ]
    expected = [(1, "DRUG", "A", 2), (2, None, None, 1), (3, None, None, 0)]
    assert run(queries.primary_intervention, [*studies, None]) == expected


def test_cohort_size_counts_records_and_distinct_trial_ids(run):
    matching = [
        study(nct_id, phases=["PHASE4", "PHASE2"], conditions=[None, "preCANCERous"])
        for nct_id in "AAa"
    ]
    non_matching = [
        study("B", phases=["phase2"], conditions=["cancer"]),
        study("C", phases=["PHASE3"]),
        None,
    ]
    missing_id = study("", phases=["PHASE3"], conditions=["cancer"])
    assert run(queries.cohort_size, [*matching, missing_id, *non_matching]) == [
        (7, 4, 2)
    ]


def test_repeat_impact_reports_what_duplicate_records_add(run):
    studies = [
        study("A", lead=("Acme", None), conditions=["x"], sites=[{}]),
        study(
            "A",
            status="OLD",
            lead=("Acme.", None),
            conditions=["x", "y", ""],
            sites=[{}, None],
        ),
        study(
            "A",
            status="NEW",
            lead=("ACME", None),
            conditions=["y", "X"],
            sites=[{}, {}],
        ),
        *map(study, ["once", "", ""]),
    ]
    assert run(queries.repeat_impact, studies) == [("A", 3, None, "NEW", 2, 2, 3)]


def test_null_sponsor_class_counts_as_conflict_but_never_as_majority(run):
    studies = [
        study(None, lead=("Steady", "FED")),
        study(
            "A",
            lead=("Acme", None),
            collaborators=[("Acme.", "OTHER"), ("Acme", None), ("Steady", "NIH")],
        ),
        study("A", lead=("Acme", "NIH"), collaborators=[("Steady", "NIH")]),
    ]
    assert run(queries.sponsor_class_conflicts, studies) == [
        ("Acme", 4, None, "NIH", 1)
    ]
