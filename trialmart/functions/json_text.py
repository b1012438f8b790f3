"""Strict JSON parsing with Spark's built-in JSON functions.

`from_json` is lenient in three ways that matter for ingestion: it ignores anything after the first value,
it cannot distinguish the string "{}" from the object {} when parsing as STRING, and it round-trips
floating-point literals through a double. These helpers address all three without leaving the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    left,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from trialmart.functions.lists import evaluate_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_END_SENTINEL = "end of the enclosed document"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'

# During parsing, each number with a fraction or an exponent is encoded as a string prefixed with this marker.
_NUMBER_MARKER = "number-5b0e7c1d9a4f4e62b8d3:"
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
_FLOAT_PATTERN = (
    rf"(?<=[\s:,\[]){_INTEGER_PATTERN}(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}}])"
)
_NEXT_FLOAT_PATTERN = rf'\G((?:"{_STRING_CONTENT_PATTERN}"|[^"\d-]++|{_INTEGER_PATTERN}(?![.eE]))*+)({_FLOAT_PATTERN})'
_FLOAT_PRECHECK_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"

_JSON_PREFIX_PATTERN = r"\A(?:[\[{\d-]|true|false)"
_ESCAPED_LETTER_PATTERN = r"\\u00[4-7]"


def _mark_floats(text: Column) -> Column:
    marked_json = regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    return when(text.rlike(_FLOAT_PRECHECK_PATTERN), marked_json).otherwise(text)


def unmarked(text: Column) -> Column:
    """Restore the float literals in an element returned by `extract_marked_elements`."""
    restored = regexp_replace(text, f'"{_NUMBER_MARKER}([^"]*)"', "$1")
    return when(text.contains(_NUMBER_MARKER), restored).otherwise(text)


def parse_marked_json(
    marked_json: Column, schema: str, options: dict[str, str] | None = None
) -> Column:
    """Like `parse_json_lossless`, for an element from `extract_marked_elements` whose floats are already marked."""

    def restore_floats(value: Column) -> Column:
        # Strip the quotes and marker from numbers nested in a string field, but only the marker from
        # a number that is the entire field.
        unmarked_json = regexp_replace(
            to_json(value), rf'\\"{_NUMBER_MARKER}([^\\]*)\\"|{_NUMBER_MARKER}', "$1"
        )
        return when(
            marked_json.contains(_NUMBER_MARKER), from_json(unmarked_json, schema)
        ).otherwise(value)

    return evaluate_once(from_json(marked_json, schema, options), restore_floats)


def parse_json_lossless(
    text: Column, schema: str, options: dict[str, str] | None = None
) -> Column:
    """Like `from_json`, but preserve numeric literals verbatim in values parsed as STRING."""
    return evaluate_once(
        _mark_floats(text),
        lambda marked_json: parse_marked_json(marked_json, schema, options),
    )


def _parse_single_document(text: Column, sql_type: str, sentinel_json: str) -> Column:
    """Parse text that is exactly one JSON value, or return null.

    The text is wrapped in an array and followed by `sentinel_json`, a value of the same type. The sentinel
    parses as the second element only if the text is not truncated and has no trailing content.
    """

    def parse_as_array(document: Column) -> Column:
        return from_json(
            concat(lit("["), document, lit("]")),
            f"ARRAY<{sql_type}>",
            STRICT_JSON_OPTIONS,
        )

    sentinel = parse_as_array(lit(sentinel_json))[0]
    return evaluate_once(
        parse_as_array(concat(_mark_floats(text), lit(f",{sentinel_json}"))),
        lambda values: when(
            (size(values) == 2) & (get(values, 1) == sentinel), get(values, 0)
        ),
    )


def blank_string_values(text: Column) -> Column:
    """Replace every JSON string value with an empty string, leaving keys unchanged.

    Values parsed as STRING from the result have an unambiguous JSON type; see `infer_json_type`.
    """
    return regexp_replace(
        text,
        rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")',
        "$1$2$3",
    )


def infer_json_type(value: Column) -> Column:
    """Return the JSON type of a value parsed as STRING from the output of `blank_string_values`."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def extract_object_members(text: Column, *names: str) -> Column:
    """Return a struct of the named members if the text is one complete JSON object, else null.

    Names must consist of ASCII letters. Each member is a struct of `text` (its value without indentation,
    or null if absent or null) and an `is_string` flag.
    """
    schema = f"STRUCT<{', '.join(f'{name}: STRING' for name in names)}>"

    def build_member_struct(members: Column, name: str) -> Column:
        value = members[name]
        # Parse a second time only if a value that looks like JSON may have been a quoted string.
        maybe_quoted = text.rlike(rf'"{name}"\s*+:\s*+"') | text.rlike(
            _ESCAPED_LETTER_PATTERN
        )
        is_string = (
            when(value.isNull() | value.startswith(_NUMBER_MARKER), False)
            .when(~left(value, lit(5)).rlike(_JSON_PREFIX_PATTERN), True)
            .when(
                maybe_quoted, from_json(blank_string_values(text), schema)[name] == ""
            )
            .otherwise(False)
        )
        raw_text = replace(unmarked(value), lit(_NUMBER_MARKER))
        return struct(raw_text.alias("text"), is_string.alias("is_string")).alias(name)

    parsed = when(
        text.rlike(r"\A\s*\{"),
        _parse_single_document(text, schema, f'{{"{names[0]}": "{_END_SENTINEL}"}}'),
    )
    return evaluate_once(
        parsed,
        lambda obj: when(
            obj.isNotNull(), struct(*(build_member_struct(obj, name) for name in names))
        ),
    )


def extract_marked_elements(text: Column) -> Column:
    """Like `array_elements`, but leave floats marked so that they are scanned for once, not again per element."""

    def to_json_text(element: Column, blanked_element: Column) -> Column:
        quoted = regexp_replace(to_json(array(element)), r"\A\[|\]\z", "")
        return (
            when(element.isNull(), "null")
            .when(blanked_element == "", quoted)
            .otherwise(element)
        )

    def restore_quotes(elements: Column) -> Column:
        # Fast path for the common case: an array of objects with no string starting with a brace needs no second parse.
        only_objects = (
            forall(elements, lambda element: element.startswith("{"))
            & ~text.contains('"{')
            & ~text.contains("\\u007")
        )
        blanked_elements = from_json(
            blank_string_values(_mark_floats(text)),
            "ARRAY<STRING>",
            STRICT_JSON_OPTIONS,
        )
        return when(only_objects, elements).otherwise(
            zip_with(elements, blanked_elements, to_json_text)
        )

    return evaluate_once(
        _parse_single_document(text, "ARRAY<STRING>", f'["{_END_SENTINEL}"]'),
        restore_quotes,
    )


def array_elements(text: Column) -> Column:
    """Return the JSON text of each element if the text is one complete JSON array, else null."""
    return transform(extract_marked_elements(text), unmarked)
