"""Parse API pages and validate their studies for loading.

An error rejects only the affected file or study. Each rejected row gets the first reason that applies:

- `bad_page`: the file is not one complete JSON array;
- `malformed`: the element is not an object, or a value's JSON type does not match the schema;
- `missing_id`: the study has no trial id;
- `too_long`: a value that would be stored exceeds its column's length limit.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    exists,
    json_object_keys,
    length,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from trialmart import schemas
from trialmart.functions import fields
from trialmart.functions.json_text import (
    array_elements,
    extract_marked_elements,
    parse_json_lossless,
    parse_marked_json,
    unmarked,
)
from trialmart.functions.lists import evaluate_once, prefix_sums
from trialmart.functions.reuse import built_once
from trialmart.functions.text import is_filled
from trialmart.ingest.records import clean_columns, build_clean_columns
from trialmart.operators.ordering import with_row_numbers
from trialmart.operators.rows import explode_with_position, with_column_evaluated_once
from trialmart.sources.scratch import materialize

_ID_ONLY_SCHEMA = "protocolSection STRUCT<identificationModule: STRUCT<nctId: STRING>>"
_CORRUPT_RECORD_COLUMN = "_misfit"


def readable_id(study_json: Column) -> Column:
    """Extract the trial id from a study's JSON text, even if its other fields are malformed."""
    return parse_json_lossless(study_json, _ID_ONLY_SCHEMA)["protocolSection"][
        "identificationModule"
    ]["nctId"]


def explode_page_elements(pages_df: DataFrame) -> DataFrame:
    """Return one row `(file_name, study_no, json)` per element, valid or not, of every parseable page."""
    elements_df = explode_with_position(
        pages_df, array_elements(col("body")), "file_name"
    )
    return elements_df.toDF("file_name", "study_no", "json")


def list_arrival_order(pages_df: DataFrame) -> DataFrame:
    """Return each element's file name and position, its `arrival_no` in that order, and its id if parseable."""
    ids_df = explode_page_elements(pages_df).select(
        "file_name", "study_no", readable_id(col("json")).alias("nct_id")
    )
    # Sorting reads its input twice, so materialize it to parse the JSON only once.
    numbered_df = with_row_numbers(
        materialize(ids_df), ["file_name", "study_no"], "arrival_no"
    )
    return numbered_df.select("file_name", "study_no", "arrival_no", "nct_id")


def _get_rejection_reason(get_field: Callable[[str], Column]) -> Column:
    def exceeds_length_limit(table: str, get_value: Callable[[str], Column]) -> Column:
        limits = schemas.LENGTH_LIMITS[table].items()
        return reduce(or_, (length(get_value(name)) > limit for name, limit in limits))

    is_too_long = (
        exceeds_length_limit("trials", get_field)
        | exists(
            get_field("sponsors"),
            lambda sponsor: exceeds_length_limit("sponsors", sponsor.getField),
        )
        | exists(
            get_field("conditions"),
            lambda condition: exceeds_length_limit("conditions", lambda _: condition),
        )
        | exists(
            get_field("sites"),
            lambda site: exceeds_length_limit("locations", site.getField),
        )
    )
    return when(~is_filled(get_field("nct_id")), "missing_id").when(
        is_too_long, "too_long"
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Clean and validate parsed records. Rejected records get a `reason` and their `raw_json`."""
    validated_df = with_column_evaluated_once(
        records_df.withColumns(clean_columns()), "reason", _get_rejection_reason(col)
    )
    return validated_df.withColumn(
        "raw_json", when(is_rejected(), to_json("study"))
    ).drop("study")


def _validate_element(text: Column) -> Column:
    """Return a struct with a page element's cleaned `record` and, if it is rejected, its `reason` and `json`."""

    def validate_study(study: Column) -> Column:
        # A missing flag means false but an explicit null means unknown, and only the raw JSON distinguishes them.
        is_flag_missing = ~array_contains(json_object_keys(text), "hasResults")
        has_results = coalesce(
            fields.of(study, fields.HAS_RESULTS), when(is_flag_missing, False)
        )
        columns = build_clean_columns(study) | {"has_results": has_results}
        malformed_reason = when(
            ~text.startswith("{") | study[_CORRUPT_RECORD_COLUMN].isNotNull(),
            "malformed",
        )

        def validate_record(record: Column) -> Column:
            def build_result(reason: Column) -> Column:
                rejected_json = when(reason.isNotNull(), text)
                return struct(
                    reason.alias("reason"),
                    rejected_json.alias("json"),
                    record.alias("record"),
                )

            return evaluate_once(
                coalesce(malformed_reason, _get_rejection_reason(record.getField)),
                build_result,
            )

        return evaluate_once(
            struct(*(value.alias(name) for name, value in columns.items())),
            validate_record,
        )

    return evaluate_once(
        parse_marked_json(
            text,
            f"{schemas.STUDY_SCHEMA}, {_CORRUPT_RECORD_COLUMN} STRING",
            {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
        ),
        validate_study,
    )


@built_once
def _validate_page_elements() -> Column:
    """Return each validated `element` of the page in `body` with its `sites_before`, or null for a bad page."""

    def count_loadable_sites(element: Column) -> Column:
        return when(
            element["reason"].isNull(), element["record"]["site_count"]
        ).otherwise(0)

    def build_entry(element: Column, cumulative_sites: Column) -> Column:
        return struct(
            element.alias("element"),
            (cumulative_sites - count_loadable_sites(element)).alias("sites_before"),
        )

    def add_site_offsets(elements: Column) -> Column:
        return zip_with(
            elements,
            prefix_sums(transform(elements, count_loadable_sites)),
            build_entry,
        )

    return evaluate_once(
        transform(extract_marked_elements(col("body")), _validate_element),
        add_site_offsets,
    )


def validate_pages(pages_df: DataFrame) -> DataFrame:
    """Parse, clean and validate pages in one pass without a shuffle. Every page produces at least one row.

    Each element produces a cleaned record with its `file_name`, `study_no` and `sites_before`, the total site count
    of the loadable studies before it in its page. Rejected elements also have a `reason` and their `raw_json`. A bad
    page produces one rejected row with `study_no` 0, and an empty array one row with null `study_no` and `reason`.
    """
    # Keep the body only for bad pages, to avoid copying it into every exploded row.
    parsed_df = pages_df.withColumn("checked", _validate_page_elements())
    flagged_df = parsed_df.withColumn(
        "bad_page", when(col("checked").isNull(), struct("body"))
    )
    exploded_df = flagged_df.select(
        "file_name", "bad_page", posexplode_outer("checked").alias("position", "entry")
    )

    is_bad_page = col("bad_page").isNotNull()
    element = col("entry.element")
    reason = element["reason"]
    raw_json = unmarked(element["json"])
    nct_id = when(reason == "malformed", readable_id(raw_json)).otherwise(
        element["record"]["nct_id"]
    )
    result_df = exploded_df.select(
        "file_name",
        when(is_bad_page, 0).otherwise(col("position") + 1).alias("study_no"),
        when(is_bad_page, "bad_page").otherwise(reason).alias("reason"),
        when(is_bad_page, col("bad_page.body"))
        .when(reason.isNotNull(), raw_json)
        .alias("raw_json"),
        "entry.element.record.*",
        "entry.sites_before",
        nct_id.alias("readable_id"),
    )
    return result_df.withColumn("nct_id", col("readable_id")).drop("readable_id")


def is_rejected() -> Column:
    """Return a predicate matching rows that failed validation."""
    return col("reason").isNotNull()


def is_loadable() -> Column:
    """Return a predicate matching the valid studies in the output of `validate_pages`."""
    return col("reason").isNull() & col("study_no").isNotNull()


def get_loadable_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid records from `validate_pages`, with a `record_id` that sorts by file name, then position."""
    return validated_df.filter(is_loadable()).withColumn(
        "record_id", struct("file_name", "study_no")
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows from `validate_pages` to quarantine."""
    return validated_df.filter(is_rejected()).select(
        "file_name", "study_no", "reason", "nct_id", "raw_json"
    )
