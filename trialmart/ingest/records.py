"""Flatten and clean nested studies.

A *record* is one received copy of a study: a `study` struct and a unique `record_id` that defines arrival
order and may be of any orderable type. A *clean record* replaces the struct with the values a load would
store: the fourteen trial columns, the arrays `sponsors`, `conditions` and `sites`, and `site_count`.
It is a plain projection, so nested schema pruning lets a job read only the fields that it needs.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    get,
    lit,
    struct,
    transform,
)

from trialmart.codes import COLLABORATOR, LEAD
from trialmart.functions import fields
from trialmart.functions.dates import parse_partial_date
from trialmart.functions.lists import size_or_zero, coalesce_empty
from trialmart.functions.phases import highest_phase
from trialmart.functions.reuse import built_once
from trialmart.functions.text import clean_sponsor_name, is_filled


def extract_raw_sponsors(study: Column) -> Column:
    """Return the study's uncleaned sponsor mentions as `(name, class, role)` structs, with the lead first."""

    def build_mention(sponsor: Column, role: str) -> Column:
        return struct(
            sponsor["name"].alias("name"),
            sponsor["class"].alias("class"),
            lit(role).alias("role"),
        )

    collaborators = transform(
        fields.of(study, fields.COLLABORATORS),
        lambda sponsor: build_mention(sponsor, COLLABORATOR),
    )
    return concat(
        array(build_mention(fields.of(study, fields.LEAD_SPONSOR), LEAD)),
        coalesce_empty(collaborators),
    )


def _extract_clean_sponsors(study: Column) -> Column:
    cleaned = transform(
        extract_raw_sponsors(study),
        lambda mention: struct(
            clean_sponsor_name(mention["name"]).alias("sponsor_name"),
            mention["class"].alias("sponsor_class"),
            mention["role"].alias("lead_or_collaborator"),
        ),
    )
    return F.filter(cleaned, lambda mention: is_filled(mention["sponsor_name"]))


def _extract_sites(study: Column) -> Column:
    return transform(
        array_compact(fields.of(study, fields.LOCATIONS)),
        lambda site: struct(
            site["facility"].alias("facility_name"),
            *(
                site[name].alias(name)
                for name in ("city", "state", "country", "status")
            ),
        ),
    )


def build_clean_columns(study: Column) -> dict[str, Column]:
    """Build the column expressions of a study's clean record, keyed by column name."""
    primary_intervention = get(fields.of(study, fields.INTERVENTIONS), 0)
    return {
        "nct_id": fields.of(study, fields.NCT_ID),
        "brief_title": fields.of(study, fields.BRIEF_TITLE),
        "official_title": fields.of(study, fields.OFFICIAL_TITLE),
        "overall_status": fields.of(study, fields.OVERALL_STATUS),
        "phase": highest_phase(fields.of(study, fields.PHASES)),
        "study_type": fields.of(study, fields.STUDY_TYPE),
        "enrollment_count": fields.of(study, fields.ENROLLMENT),
        "start_date": parse_partial_date(fields.of(study, fields.START_DATE)),
        "completion_date": parse_partial_date(fields.of(study, fields.COMPLETION_DATE)),
        "primary_completion_date": parse_partial_date(
            fields.of(study, fields.PRIMARY_COMPLETION_DATE)
        ),
        "why_stopped": fields.of(study, fields.WHY_STOPPED),
        "has_results": coalesce(fields.of(study, fields.HAS_RESULTS), lit(False)),
        "primary_intervention_type": primary_intervention["type"],
        "primary_intervention_name": primary_intervention["name"],
        "sponsors": _extract_clean_sponsors(study),
        "conditions": coalesce_empty(
            F.filter(fields.of(study, fields.CONDITIONS), is_filled)
        ),
        "sites": coalesce_empty(_extract_sites(study)),
        "site_count": size_or_zero(array_compact(fields.of(study, fields.LOCATIONS))),
    }


@built_once
def clean_columns() -> Mapping[str, Column]:
    """Return the cached result of `build_clean_columns` for the `study` column."""
    return build_clean_columns(col("study"))


def clean_records(records: DataFrame) -> DataFrame:
    """Flatten and clean every record that has a trial id. Duplicate ids are kept and lengths are not validated."""
    return (
        records.filter(is_filled(fields.NCT_ID))
        .withColumns(clean_columns())
        .drop("study")
    )
