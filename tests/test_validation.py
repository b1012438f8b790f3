"""Page validation tests. All studies and files are synthetic, and most are intentionally corrupted."""

import copy
import json
import random

from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from tests.builders import make_df, collect_sorted, study, write_page_folder
from trialmart import schemas
from trialmart.ingest.validation import validate_pages, get_rejected_rows
from trialmart.sources.pages import read_pages

FOUR_BYTE_CHAR = "\U0001f9ec"

VALIDATION_CASES = [
    (study("A"), None),
    (study(" "), None),
    (study(12, conditions=[1, {"a": 2}], unknown={"deep": [1]}), None),
    (
        study(
            "A",
            enrollment=-(2**31),
            collaborators=[None],
            sites=[None, {}],
            hasResults=None,
        ),
        None,
    ),
    (
        {
            "protocolSection": {
                "identificationModule": {"nctId": "A"},
                "statusModule": None,
            }
        },
        None,
    ),
    (None, "malformed"),
    (7, "malformed"),
    ([study("A")], "malformed"),
    (json.dumps(study("A")), "malformed"),
    ({"protocolSection": ""}, "malformed"),
    (study("A", enrollment="12"), "malformed"),
    (study("A", enrollment=12.0), "malformed"),
    (study("A", enrollment=2**31), "malformed"),
    (study("A", hasResults=1), "malformed"),
    (study("A", phases="PHASE2"), "malformed"),
    (study("A", sites={"city": "North"}), "malformed"),
    (study(None, sites=["North"]), "malformed"),
    ({}, "missing_id"),
    (study("", status="x" * 51), "missing_id"),
    (
        study(
            FOUR_BYTE_CHAR * 20,
            status=FOUR_BYTE_CHAR * 50,
            conditions=[FOUR_BYTE_CHAR * 500],
            sites=[{"country": FOUR_BYTE_CHAR * 100}],
        ),
        None,
    ),
    (study("x" * 21), "too_long"),
    (study("A", status="x" * 51), "too_long"),
    (study("A", conditions=["ok", "x" * 501]), "too_long"),
    (study("A", sites=[{"state": "x" * 201}]), "too_long"),
    (study("A", sites=[{"facility": "x" * 5000}], title="x" * 5000), None),
    (study("A", phases=["x" * 51]), "too_long"),
    (study("A", phases=["x" * 51, "NA"]), None),
    (study("A", interventions=[("x" * 51, "a")]), "too_long"),
    (study("A", interventions=[None, ("x" * 51, "a")]), None),
    (study("A", lead=("x" * 501, None)), "too_long"),
    (study("A", lead=(f" {'x' * 500}.; ", None)), None),
    (study("A", collaborators=[("Acme", "x" * 51)]), "too_long"),
    (study("A", collaborators=[("...", "x" * 51)]), None),
]


def test_assigns_first_matching_rejection_reason(spark):
    body = json.dumps([element for element, _ in VALIDATION_CASES], indent=2)
    validated_rows = validate_pages(
        make_df(spark, "file_name STRING, body STRING", [("page_1.json", body)])
    ).collect()

    assert [row.reason for row in validated_rows] == [
        reason for _, reason in VALIDATION_CASES
    ]
    quarantined = [json.loads(row.raw_json) for row in validated_rows if row.reason]
    assert quarantined == [element for element, reason in VALIDATION_CASES if reason]


def test_quarantine_preserves_corrupt_file_contents_and_parseable_ids(spark, tmp_path):
    malformed_study = study("NCT1", sites=[1])
    malformed_study["protocolSection"] = dict(
        reversed(malformed_study["protocolSection"].items())
    )
    pages = {
        "page_1.json": "[{",
        "page_2.json": "",
        "page_3.json": [],
        "page_4.json": [malformed_study],
        "notes.json": "[",
    }
    folder = write_page_folder(tmp_path / "a folder+%20", pages)
    (tmp_path / "a folder+%20" / "page_5.json").write_bytes(b'["\xff"]')

    assert collect_sorted(
        get_rejected_rows(validate_pages(read_pages(spark, folder)))
    ) == [
        ("page_1.json", 0, "bad_page", None, "[{"),
        ("page_2.json", 0, "bad_page", None, ""),
        (
            "page_4.json",
            1,
            "malformed",
            "NCT1",
            json.dumps(malformed_study, separators=(",", ":")),
        ),
        ("page_5.json", 0, "bad_page", None, None),
    ]


def conforms_to_type(value, data_type):
    """Check in plain Python whether a decoded JSON value conforms to a data type in the study schema."""
    if value is None:
        return True
    if isinstance(data_type, StructType):
        return isinstance(value, dict) and all(
            conforms_to_type(value.get(field.name), field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            conforms_to_type(element, data_type.elementType) for element in value
        )
    if isinstance(data_type, IntegerType):
        return type(value) is int and -(2**31) <= value < 2**31
    return isinstance(value, bool) or not isinstance(data_type, BooleanType)


def mutate_each_node(value, replacement):
    """Yield one copy of a JSON value per node, with that node replaced by `replacement`."""
    yield replacement
    keys = (
        list(value)
        if isinstance(value, dict)
        else range(len(value)) if isinstance(value, list) else []
    )
    for key in keys:
        for mutated_child in mutate_each_node(value[key], replacement):
            mutated_value = copy.copy(value)
            mutated_value[key] = mutated_child
            yield mutated_value


FULL_STUDY = study(
    "A",
    title='q"\\é',
    phases=["NA"],
    enrollment=10,
    interventions=[("DRUG", "a")],
    lead=("Acme", "NIH"),
    collaborators=[("Beta", None), ("Gamma", None)],
    conditions=["c"],
    sites=[{"city": "North"}],
    hasResults=True,
)


def test_schema_validation_covers_every_json_type_at_every_node(spark):
    replacements = [
        None,
        True,
        3,
        2**31,
        0.5,
        "",
        "7",
        "{}",
        [],
        [1],
        [[]],
        [{}],
        {},
        {"a": [{}]},
    ]
    elements = [
        variant
        for replacement in replacements
        for variant in mutate_each_node(FULL_STUDY, replacement)
    ]
    validated_df = validate_pages(
        make_df(
            spark,
            "file_name STRING, body STRING",
            [("page_1.json", json.dumps(elements))],
        )
    )

    schema = StructType.fromDDL(schemas.STUDY_SCHEMA)
    malformed = [
        elements[row.study_no - 1]
        for row in validated_df.filter("reason = 'malformed'").collect()
    ]
    assert malformed == [
        element
        for element in elements
        if element is None or not conforms_to_type(element, schema)
    ]


def test_fuzzed_page_parsing_matches_python_json_parser(spark):
    rng = random.Random(1)
    valid_json = json.dumps([FULL_STUDY, "text", -1.5e3, None], indent=1)

    def make_fuzzed_page():
        offset = rng.choice(
            [rng.randrange(len(valid_json)), len(valid_json) - rng.randrange(30), 0]
        )
        return (
            valid_json[:offset]
            + rng.choice(['"', "", *"[]{},:\\'0-+.e \n\t\f/\x00"])
            + valid_json[offset + rng.randrange(3) :]
        )

    def count_elements(body):
        try:
            decoded = json.loads(body)
        except ValueError:
            return None
        return len(decoded) if isinstance(decoded, list) else None

    pages = [(f"page_{i:05d}.json", make_fuzzed_page()) for i in range(5000)]
    counts_df = (
        validate_pages(make_df(spark, "file_name STRING, body STRING", pages))
        .groupBy("file_name")
        .max("study_no")
    )
    assert collect_sorted(counts_df) == [
        (name, count_elements(body) or 0) for name, body in pages
    ]
