import json
import sys
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, from_json

from tests.builders import make_df
from trialmart.functions.dates import date_precision, parse_partial_date, utc_date
from trialmart.functions.json_text import (
    array_elements,
    extract_object_members,
    parse_json_lossless,
)
from trialmart.functions.lists import prefix_sums
from trialmart.functions.phases import highest_phase
from trialmart.functions.ratios import percentage
from trialmart.functions.text import clean_sponsor_name, lower_words, strip_white_space


def assert_maps_to_expected(spark, function, cases, sql_type="STRING"):
    """Assert that `function` maps each input to its expected value."""
    input_df = make_df(spark, f"value {sql_type}", [(value,) for value, _ in cases])
    outputs = [row[0] for row in input_df.select(function(col("value"))).collect()]
    assert [
        (value, output) for (value, _), output in zip(cases, outputs, strict=True)
    ] == cases


def test_parse_partial_date(spark):
    invalid_inputs = [
        "2023-02-30",
        "2023-13",
        "2023-00",
        "0000",
        "23",
        "12023",
        "20230615",
        "2023-06-15T00:00:00",
    ]
    invalid_inputs += [
        " 2023",
        "2023\n",
        "2023- 6",
        "2023-06- 0",
        "June 2023",
        "２０２３",
        "",
        None,
    ]
    valid_cases = [
        ("2023-06-15", date(2023, 6, 15)),
        ("2023-6-5", date(2023, 6, 5)),
        ("2023-06- 5", date(2023, 6, 5)),
        ("2024-02-29", date(2024, 2, 29)),
        ("2023-6", date(2023, 6, 1)),
        ("2023", date(2023, 1, 1)),
        ("0001", date(1, 1, 1)),
    ]
    assert_maps_to_expected(
        spark,
        parse_partial_date,
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_date_precision(spark):
    cases = [
        ("2023-06-15", "day"),
        ("2023-06", "month"),
        ("2023", "year"),
        ("2023-02-30", "invalid"),
    ]
    assert_maps_to_expected(
        spark,
        date_precision,
        [*cases, (" ", "invalid"), ("", "missing"), (None, "missing")],
    )


def test_utc_date_ignores_session_time_zone(spark):
    cases = [
        (datetime(2025, 11, 2, 0, 0, tzinfo=UTC), date(2025, 11, 2)),
        (datetime(2025, 11, 1, 23, 59, 59, 999_999, tzinfo=UTC), date(2025, 11, 1)),
        (datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC), date(1969, 12, 31)),
    ]
    assert_maps_to_expected(spark, utc_date, cases, "TIMESTAMP")


def test_highest_phase(spark):
    cases = [
        (["PHASE1", "PHASE2"], "PHASE2"),
        (["PHASE3", None, "PHASE4"], "PHASE4"),
        (["NA", "EARLY_PHASE1"], "EARLY_PHASE1"),
        (["phase3", "NA"], "NA"),
        (["PHASE_Y", "PHASE_X"], "PHASE_Y"),
        ([None, "PHASE_X"], None),
        ([], None),
        (None, None),
    ]
    assert_maps_to_expected(spark, highest_phase, cases, "ARRAY<STRING>")


def test_clean_sponsor_name_strips_whitespace_then_punctuation_once(spark):
    cases = [
        ("  Acme Inc. ", "Acme Inc"),
        ("Acme Inc.,;", "Acme Inc"),
        ("Acme .", "Acme "),
        ("Acme. ,", "Acme. "),
    ]
    cases += [
        ("\tACME\u00a0", "ACME"),
        ("A.\nB", "A.\nB"),
        ("Acme\n.", "Acme\n"),
        ("...", ""),
        (" ", ""),
        (None, None),
    ]
    assert_maps_to_expected(spark, clean_sponsor_name, cases)


def test_strip_white_space_matches_python_strip(spark):
    whitespace_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    texts = [
        f"{character}a{character}b{character}"
        for character in [*whitespace_chars, "\u200b", "\ufeff", "\u180e", "\x00"]
    ]
    assert_maps_to_expected(
        spark, strip_white_space, [(text, text.strip()) for text in texts]
    )


def test_clean_sponsor_name_does_not_hang_on_long_interior_runs(spark):
    name = f"a{' ' * 300_000}b{'.' * 300_000}c"
    assert_maps_to_expected(spark, clean_sponsor_name, [(f"{name}. ", name)])


def test_lower_words_tokenizes_and_lowercases(spark):
    cases = [
        ("Non-Small_Cell (IIIb), ≥2nd m²", ["non", "small", "cell", "iiib", "2nd", "m"])
    ]
    cases += [("HÔPITAL", ["hôpital"])]
    assert_maps_to_expected(spark, lower_words, [*cases, ("--", []), (None, None)])


def test_percentages_round_half_up_exactly(spark):
    def compute_exact_percentage(numerator, denominator):
        return float(
            (Decimal(100 * numerator) / denominator).quantize(
                Decimal("0.1"), ROUND_HALF_UP
            )
        )

    pairs = [
        (numerator, denominator)
        for denominator in (16, 80, 400, 2000)
        for numerator in range(denominator + 1)
    ] + [(23 * 10**13, 80 * 10**13)]
    cases = [
        ([numerator, denominator], compute_exact_percentage(numerator, denominator))
        for numerator, denominator in pairs
    ]
    assert_maps_to_expected(
        spark,
        lambda pair: percentage(pair[0], pair[1]),
        [*cases, ([0, 0], None)],
        "ARRAY<BIGINT>",
    )


def test_array_elements_requires_single_valid_json_array(spark):
    # This JSON is intentionally malformed.
    malformed = [
        "[1",
        "[[1]",
        '["a',
        "[1,]",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        "['a']",
        "[NaN]",
        "[01]",
        "\ufeff[1]",
    ]
    non_arrays = ["", " ", "null", "{}", '"[1]"', "1", None]
    assert_maps_to_expected(
        spark,
        array_elements,
        [(text, None) for text in malformed + non_arrays]
        + [(" [ ]\n", []), ("[1]\r\n", ["1"])],
    )


def test_array_elements_preserves_json_types(spark):
    ambiguous_values = ["{}", {}, None, "null", 12, "12", "", True, [1]]
    ambiguous_values += ['say "{"', '\\":', {"a": ":", "b": None}, "\\" * 50_000]
    texts = [json.dumps(ambiguous_values, indent=2), '[{}, "\\u007b}"]']
    rows = (
        make_df(spark, "text STRING", [(text,) for text in texts])
        .select(array_elements(col("text")))
        .collect()
    )
    assert [[json.loads(element) for element in row[0]] for row in rows] == [
        ambiguous_values,
        [{}, "{}"],
    ]


def test_extract_object_members_requires_single_valid_json_object(spark):
    # This JSON is intentionally malformed or not an object.
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{}',
        '{"a": }',
        '"{}"',
        "[{}]",
        "null",
        "",
        None,
    ]
    valid_cases = [
        (' {"a": {"b": null}}\n', (('{"b":null}', False),)),
        ("{}", ((None, False),)),
    ]
    assert_maps_to_expected(
        spark,
        lambda text: extract_object_members(text, "a"),
        [*valid_cases, *((text, None) for text in invalid_inputs)],
    )


def test_extract_object_members_distinguishes_quoted_and_unquoted_values(spark):
    values = ["[1.50]", "{}", "12", "-3", "1e400", "true"]
    cases = [
        *((f'{{"b": {{"a": "x"}}, "a": {value}}}', (value, False)) for value in values),
        *(
            (f'{{"a" : "{value}"}}', (value, True))
            for value in [*values, "", "null", "word"]
        ),
        ('{"\\u0061": "12"}', ("12", True)),
        ('{"a": "1", "a": 2}', ("2", False)),
        ('{"a": null}', (None, False)),
    ]
    assert_maps_to_expected(
        spark, lambda text: extract_object_members(text, "b", "a")["a"], cases
    )


def test_array_elements_preserves_numeric_literals(spark):
    literals = [
        "0.12345678901234567890123",
        "1e400",
        "-1.50",
        "1E-3",
        "10",
        '"1.50"',
        '"a,\\",1.50]"',
        '{"n":[2.0]}',
    ]
    # This JSON is intentionally malformed.
    malformed = [
        "[1.5, 01.5]",
        "[1.]",
        "[1.5e]",
        "[{1.5: 2}]",
        "[1.5 2.5]",
        "[.5, 1.5]",
        "[--1.5]",
        "[1.5.5]",
    ]
    assert_maps_to_expected(
        spark,
        array_elements,
        [
            (f"[ {' , '.join(literals)} ]", literals),
            *((text, None) for text in malformed),
        ],
    )


def test_parse_json_lossless_preserves_numeric_literals_in_string_fields(spark):
    cases = [
        (
            '{"id": 1e3, "names": [1.50, 1.5, "1.50", 7], "count": 7}',
            ("1e3", ["1.50", "1.5", "1.50", "7"], 7),
        ),
        (
            '{"id": {"a": [1.50, "2.50"]}, "names": [null], "count": 7.0}',
            ('{"a":[1.50,"2.50"]}', [None], None),
        ),
    ]
    assert_maps_to_expected(
        spark,
        lambda text: parse_json_lossless(
            text, "id STRING, names ARRAY<STRING>, count INT"
        ),
        cases,
    )


def test_prefix_sums_handles_arrays_of_any_length(spark):
    arrays = [
        [number * number % 7 for number in range(1, length + 1)]
        for length in (*range(10), 63, 64, 65, 1000)
    ]
    expected = [
        [sum(numbers[: index + 1]) for index in range(len(numbers))]
        for numbers in arrays
    ]
    assert_maps_to_expected(
        spark,
        lambda text: prefix_sums(from_json(text, "ARRAY<INT>")),
        list(zip(map(str, arrays), expected)),
    )
