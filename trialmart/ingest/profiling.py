"""Profile raw data before loading it, to show its contents and the effect of the cleaning rules."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lit,
    map_entries,
    reverse,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import StructType

from trialmart import schemas
from trialmart.codes import COLLABORATOR, LEAD
from trialmart.functions import fields
from trialmart.functions.dates import date_precision, parse_partial_date
from trialmart.functions.json_text import blank_string_values, infer_json_type
from trialmart.functions.lists import size_or_zero, coalesce_empty
from trialmart.functions.phases import highest_known_phase, highest_phase
from trialmart.functions.text import clean_sponsor_name, is_filled
from trialmart.ingest.records import extract_raw_sponsors
from trialmart.ingest.validation import explode_page_elements
from trialmart.operators.rows import with_column_evaluated_once

_DATE_FIELDS = {
    "start": fields.START_DATE,
    "completion": fields.COMPLETION_DATE,
    "primary_completion": fields.PRIMARY_COMPLETION_DATE,
}
_PROTOCOL = "protocolSection"
_SKETCH_GROUPS = 512


def profile(records: DataFrame) -> DataFrame:
    """Flatten each record to one row without cleaning or parsing. Arrays are joined with '|'."""

    def join_with_pipe(array_path: str) -> Column:
        return concat_ws("|", array_path)

    first_site = get(fields.LOCATIONS, 0)
    return records.select(
        "record_id",
        col(fields.NCT_ID).alias("nct_id"),
        col(fields.BRIEF_TITLE).alias("brief_title"),
        col(fields.OVERALL_STATUS).alias("overall_status"),
        join_with_pipe(fields.PHASES).alias("phases"),
        col(fields.ENROLLMENT).alias("enrollment_count"),
        col(fields.START_DATE).alias("start_text"),
        col(f"{fields.LEAD_SPONSOR}.name").alias("lead_name"),
        col(f"{fields.LEAD_SPONSOR}.class").alias("lead_class"),
        join_with_pipe(f"{fields.COLLABORATORS}.name").alias("collaborator_names"),
        join_with_pipe(fields.CONDITIONS).alias("condition_names"),
        size_or_zero(fields.LOCATIONS).alias("site_entries"),
        first_site["facility"].alias("first_facility"),
        first_site["city"].alias("first_city"),
        first_site["country"].alias("first_country"),
    )


def profile_dates(records: DataFrame) -> DataFrame:
    """Unpivot each record's three dates into rows with the raw text, parsed date and precision (lost on load)."""
    raw_dates = records.select(
        "record_id", *(col(path).alias(name) for name, path in _DATE_FIELDS.items())
    )
    raw_text = col("raw_text")
    return raw_dates.unpivot(
        "record_id", list(_DATE_FIELDS), "date_field", "raw_text"
    ).withColumns(
        {
            "parsed_date": parse_partial_date(raw_text),
            "date_precision": date_precision(raw_text),
        }
    )


def profile_phases(records: DataFrame) -> DataFrame:
    """Return each record's phase count, the phase that would be stored, and whether that code is known."""
    phases = col(fields.PHASES)
    return records.select(
        "record_id",
        size_or_zero(phases).alias("listed_phases"),
        highest_phase(phases).alias("phase"),
        highest_known_phase(phases).isNotNull().alias("is_known"),
    )


def profile_primary_interventions(records: DataFrame) -> DataFrame:
    """Return each record's first intervention (the only one stored) and the number of interventions dropped."""
    primary_intervention = get(fields.INTERVENTIONS, 0)
    return records.select(
        "record_id",
        primary_intervention["type"].alias("primary_intervention_type"),
        primary_intervention["name"].alias("primary_intervention_name"),
        greatest(size_or_zero(fields.INTERVENTIONS) - 1, lit(0)).alias(
            "other_interventions"
        ),
    )


def profile_sponsor_spellings(records: DataFrame) -> DataFrame:
    """Return each raw sponsor spelling with its cleaned name and its mention count per role."""
    mentions = records.select(inline(extract_raw_sponsors(col("study")))).filter(
        is_filled("name")
    )
    spellings = mentions.groupBy("name").agg(
        count_if(col("role") == LEAD).alias("lead_mentions"),
        count_if(col("role") == COLLABORATOR).alias("collaborator_mentions"),
    )
    return spellings.select(
        col("name").alias("raw_name"),
        clean_sponsor_name(col("name")).alias("sponsor_name"),
        "lead_mentions",
        "collaborator_mentions",
    )


def estimate_frequent_conditions(
    records: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return the condition strings that make up at least `min_share` of all mentions, with estimated counts.

    Each task keeps a fixed-size frequent-items sketch, so the long tail of rare spellings is never
    shuffled. The error of each estimate is at most `max_error` times the total mention count, and no
    condition with a share below `min_share - max_error` is reported.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    # The sketch's error bound is 3.5 / num_counters, which must not exceed half of max_error.
    num_counters = math.ceil(2 * 3.5 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    mentions = records.select(explode(fields.CONDITIONS).alias("name")).filter(
        is_filled("name")
    )
    # Aggregate in two stages so that a single task does not have to merge every sketch of a very large scan.
    partial_sketches = (
        mentions.withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(name, {num_counters}) AS sketch"),
            count("*").alias("mentions"),
        )
    )
    # Group by a constant: without a grouping key, a task that has no sketch to merge would fail.
    top_items = partial_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k}) AS top"
        ),
        F.sum("mentions").alias("total_mentions"),
    )
    estimates = top_items.select(
        inline("top").alias("condition_name", "approx_mentions"), "total_mentions"
    )
    return estimates.filter(
        col("approx_mentions") >= col("total_mentions") * (min_share - max_error / 2)
    )


def _parse_object_entries(json_object: Column) -> Column:
    return map_entries(from_json(json_object, "MAP<STRING, STRING>"))


def _extract_key_types(entries_col: str, prefix: str) -> Column:
    """Return `(key_path, json_type)` per entry of an object with blanked strings. The last duplicate key wins."""
    reversed_keys = reverse(f"{entries_col}.key")
    deduplicated = F.filter(
        reverse(entries_col),
        lambda entry, i: array_position(reversed_keys, entry["key"]) == i + 1,
    )
    return coalesce_empty(
        transform(
            deduplicated,
            lambda entry: struct(
                concat(lit(prefix), entry["key"]).alias("key_path"),
                infer_json_type(entry["value"]).alias("json_type"),
            ),
        )
    )


def profile_json_keys(pages: DataFrame) -> DataFrame:
    """Count studies per observed section or module key and JSON type, flagging whether the key is in the schema."""
    objects = explode_page_elements(pages).filter(col("json").startswith("{"))
    with_sections = with_column_evaluated_once(
        objects, "sections", _parse_object_entries(blank_string_values(col("json")))
    )
    protocol = try_element_at(
        F.filter("sections", lambda entry: entry["key"] == _PROTOCOL), lit(-1)
    )
    with_modules = with_column_evaluated_once(
        with_sections, "modules", _parse_object_entries(protocol["value"])
    )
    key_types = array_union(
        _extract_key_types("sections", ""),
        _extract_key_types("modules", f"{_PROTOCOL}."),
    )

    study_schema = StructType.fromDDL(schemas.STUDY_SCHEMA)
    schema_paths = [
        *study_schema.names,
        *(f"{_PROTOCOL}.{name}" for name in study_schema[_PROTOCOL].dataType.names),
    ]
    return (
        with_modules.select("file_name", inline(key_types))
        .groupBy("key_path", "json_type")
        .agg(count("*").alias("study_count"), F.min("file_name").alias("first_file"))
        .withColumn("in_schema", col("key_path").isin(schema_paths))
    )
