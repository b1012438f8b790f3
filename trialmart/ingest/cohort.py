"""Select a cohort of studies from a registry dump."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    expr,
    get,
    lit,
    lower,
    sort_array,
    struct,
    to_json,
    when,
)

from trialmart.codes import PHASE2, PHASE3
from trialmart.functions import fields
from trialmart.functions.text import is_filled
from trialmart.operators.ordering import with_row_numbers
from trialmart.sources.pages import PAGE_SIZE, page_file_name


@dataclass(frozen=True)
class Cohort:
    """Filter for studies with a condition containing `term` (case-insensitive), any of `phases`, and `status`.

    Empty `phases` or a `status` of None disables that filter. Phases are matched against the study's full
    phase array, so a phase 3/4 study is in a phase 3 cohort although it is stored as phase 4.
    """

    term: str = "cancer"
    phases: tuple[str, ...] = (PHASE2, PHASE3)
    status: str | None = None

    def _has_term(self, condition: Column) -> Column:
        return lower(condition).contains(lower(lit(self.term)))

    def matched_condition(self) -> Column:
        """Return the study's first condition that contains the term."""
        return get(F.filter(fields.CONDITIONS, self._has_term), 0)

    def matches(self) -> Column:
        """Return the cohort's filter predicate. Each record is evaluated independently, with or without an id."""
        predicate = lit(True)
        if self.status is not None:
            predicate &= col(fields.OVERALL_STATUS) == self.status
        if self.phases:
            predicate &= arrays_overlap(fields.PHASES, lit(list(self.phases)))
        return predicate & exists(fields.CONDITIONS, self._has_term)


def members(records: DataFrame, cohort: Cohort) -> DataFrame:
    """Return the records in the cohort, each with its first matching condition."""
    return records.filter(cohort.matches()).select(
        "record_id",
        col(fields.NCT_ID).alias("nct_id"),
        cohort.matched_condition().alias("matched_condition"),
    )


def size(records: DataFrame, cohort: Cohort) -> DataFrame:
    """Return one row with the counts of all records, matching records and distinct matching trials."""
    flagged = records.select(
        cohort.matches().alias("matches"), col(fields.NCT_ID).alias("nct_id")
    )
    return flagged.agg(
        count("*").alias("total_records"),
        count_if("matches").alias("matching_records"),
        count_distinct(when(col("matches") & is_filled("nct_id"), col("nct_id"))).alias(
            "matching_trials"
        ),
    )


def paginate(records: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Group studies into `(file_name, body)` pages in arrival order. Only the last page may be partial."""
    if page_size < 1:
        raise ValueError("a page holds at least one study")
    row_numbers = with_row_numbers(records.select("record_id"), ["record_id"], "number")
    page_entries = records.join(row_numbers, "record_id").select(
        (expr(f"(number - 1) div {page_size:d}") + 1).alias("page_no"),
        struct("number", to_json("study").alias("json")).alias("entry"),
    )
    pages = page_entries.groupBy("page_no").agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    return pages.select(
        page_file_name(col("page_no")).alias("file_name"),
        concat(lit("["), array_join("entries.json", ",\n", "null"), lit("]")).alias(
            "body"
        ),
    )
