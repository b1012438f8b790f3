"""Reconstruct what each extraction run received from the API request log.

The log has one row per request: `run_id`, `page_no`, `attempt`, `http_status` and `body`. A request
*succeeded* if its status is 200 and its body is one complete JSON object. A page's *accepted response*
(`answer` in column names) is its earliest successful attempt. A request may be logged more than once.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    struct,
    transform,
    when,
)

from trialmart.functions.json_text import array_elements, extract_object_members
from trialmart.functions.ratios import total
from trialmart.functions.text import is_filled
from trialmart.ingest.validation import readable_id
from trialmart.operators.joins import lookup_join
from trialmart.operators.rows import explode_with_position, with_column_evaluated_once
from trialmart.schemas import RESPONSE_ENVELOPE
from trialmart.sources.pages import page_file_name
from trialmart.sources.scratch import materialize, materialize_with_metric

_REQUEST_KEY = ["run_id", "page_no", "attempt"]
_EMPTY_JSON_ARRAY = "[]"
_MAX_BROADCAST_ROWS = 1_000_000


class SavedPages(NamedTuple):
    """Saved pages keyed by `run_id` and `file_name`: one DataFrame with each `body`, one with the run's `outcome`."""

    bodies: DataFrame
    outcomes: DataFrame


def parse_responses(request_log: DataFrame) -> DataFrame:
    """Parse each log row into a `succeeded` flag, its `studies` as a JSON array, and its pagination fields.

    A missing or non-array `studies` defaults to an empty array, and a missing or non-integer total to 0.
    """

    def get_non_string_field(name: str) -> Column:
        return when(~col("envelope")[name]["is_string"], col("envelope")[name]["text"])

    envelope = when(
        col("http_status") == 200,
        extract_object_members(col("body"), *RESPONSE_ENVELOPE),
    )
    return with_column_evaluated_once(request_log, "envelope", envelope).select(
        *_REQUEST_KEY,
        col("envelope").isNotNull().alias("succeeded"),
        when(
            get_non_string_field("studies").startswith("["),
            get_non_string_field("studies"),
        )
        .otherwise(_EMPTY_JSON_ARRAY)
        .alias("studies"),
        coalesce(get_non_string_field("totalCount").try_cast("bigint"), lit(0)).alias(
            "total_count"
        ),
        col("envelope.nextPageToken.text").alias("next_page_token"),
    )


def _deduplicate_requests(request_log: DataFrame) -> DataFrame:
    """Return one row per request. Studies are reduced to their `ids` first to avoid shuffling response bodies."""
    ids = transform(array_elements(col("studies")), readable_id)
    return (
        parse_responses(request_log)
        .withColumn("ids", ids)
        .drop("studies")
        .dropDuplicates(_REQUEST_KEY)
    )


def received_studies(request_log: DataFrame) -> DataFrame:
    """Return one row per element, valid or not, of each successful response, with its pagination fields."""
    elements = explode_with_position(
        _deduplicate_requests(request_log),
        "ids",
        *_REQUEST_KEY,
        "total_count",
        "next_page_token",
    )
    return elements.select(
        *_REQUEST_KEY,
        col("position").alias("study_no"),
        "total_count",
        "next_page_token",
        col("entry").alias("nct_id"),
    )


def reconcile_runs(request_log: DataFrame) -> DataFrame:
    """Count each run's failed requests and reconcile the distinct trials received with the total on page 1."""
    accepted_response = min_by(
        struct("total_count", "ids"), when(col("succeeded"), col("attempt"))
    )
    pages = (
        _deduplicate_requests(request_log)
        .groupBy("run_id", "page_no")
        .agg(
            count("*").alias("requests"),
            count_if(~col("succeeded")).alias("failed"),
            accepted_response.alias("answer"),
        )
    )
    exploded = pages.select(
        "run_id",
        "requests",
        "failed",
        col("answer").isNotNull().cast("int").alias("answered"),
        when(col("page_no") == 1, col("answer.total_count")).alias("announced"),
        posexplode_outer("answer.ids").alias("position", "nct_id"),
    )

    def sum_once_per_page(col_name: str) -> Column:
        return total(when(coalesce("position", lit(0)) == 0, col(col_name)))

    runs = exploded.groupBy("run_id").agg(
        sum_once_per_page("requests").alias("requests"),
        sum_once_per_page("failed").alias("failed_requests"),
        sum_once_per_page("answered").alias("pages_answered"),
        F.max("announced").alias("announced_total"),
        count("position").alias("received_studies"),
        count_distinct(nullif("nct_id", lit(""))).alias("distinct_ids"),
    )
    return runs.withColumn("shortfall", col("announced_total") - col("distinct_ids"))


def _get_run_outcomes(accepted_responses: DataFrame) -> DataFrame:
    """Return the `last_page` to save and the `outcome` of each run whose first page has an accepted response.

    The stop condition is evaluated independently for each page and the earliest stop is used, which avoids
    iterating through a run's pages sequentially.
    """
    page_no = col("page_no").cast("bigint")
    pages = accepted_responses.select(
        "run_id", page_no.alias("page_no"), "is_empty", "has_token"
    )
    next_page_flags = pages.select(
        "run_id", (page_no - 1).alias("page_no"), lit(True).alias("followed")
    )
    outcome = (
        when(col("is_empty") & (page_no > 1), "empty_page")
        .when(~col("has_token"), "complete")
        .when(col("followed").isNull(), "failed")
    )
    page_outcomes = pages.join(
        next_page_flags, ["run_id", "page_no"], "left"
    ).withColumn("outcome", outcome)
    runs = page_outcomes.groupBy("run_id").agg(
        F.min("page_no").alias("first_page"),
        F.min(when(col("outcome").isNotNull(), struct("page_no", "outcome"))).alias(
            "stop"
        ),
    )
    empty_page_offset = (col("stop.outcome") == "empty_page").cast("int")
    return runs.filter(col("first_page") == 1).select(
        "run_id",
        (col("stop.page_no") - empty_page_offset).alias("last_page"),
        "stop.outcome",
    )


def select_saved_pages(request_log: DataFrame) -> SavedPages:
    """Select the pages to save for each run.

    A run fetches consecutive pages starting at 1. It ends as `complete` after a page without a next-page token,
    as `failed` at a page without an accepted response, and as `empty_page` at an empty page after the first.

    The selection does not use the bodies. Nearly every successful response is saved, so the row ids of the rest
    are broadcast for an anti join that avoids shuffling the bodies, unless they exceed the broadcast limit.
    """
    successful_responses = materialize(
        parse_responses(request_log.filter(col("page_no") >= 1))
        .filter("succeeded")
        .select(
            *_REQUEST_KEY,
            monotonically_increasing_id().alias("row_no"),
            col("studies").alias("body"),
            (col("studies") == _EMPTY_JSON_ARRAY).alias("is_empty"),
            is_filled("next_page_token").alias("has_token"),
        )
    )
    first_attempt = F.min(
        struct("attempt", col("row_no").alias("answer_no"), "is_empty", "has_token")
    ).alias("first")
    accepted = (
        successful_responses.groupBy("run_id", "page_no")
        .agg(first_attempt)
        .select("run_id", "page_no", "first.*")
        .drop("attempt")
    )
    joined = lookup_join(
        lookup_join(successful_responses, accepted, ["run_id", "page_no"]),
        _get_run_outcomes(accepted),
        ["run_id"],
        "left",
    )
    outcome = when(
        expr("row_no = answer_no AND page_no <= last_page"), col("outcome")
    ).alias("outcome")
    file_name = page_file_name(col("page_no")).alias("file_name")
    row_outcomes, excluded_count = materialize_with_metric(
        joined.select("row_no", "run_id", file_name, outcome),
        count_if(col("outcome").isNull()),
    )
    excluded_ids = row_outcomes.filter("outcome IS NULL").select("row_no")
    saved_pages = successful_responses.join(
        (
            broadcast(excluded_ids)
            if excluded_count <= _MAX_BROADCAST_ROWS
            else excluded_ids
        ),
        "row_no",
        "anti",
    )
    return SavedPages(
        saved_pages.select("run_id", file_name, "body"),
        row_outcomes.filter("outcome IS NOT NULL").drop("row_no"),
    )
