"""Explicit schemas and constraints for the raw deliveries and the six registry tables.

Schemas are never inferred: a delivery in which no study has a stop reason must still include that column.
"""

from typing import NamedTuple

STUDY_SCHEMA = """
    protocolSection STRUCT<
        identificationModule: STRUCT<nctId: STRING, briefTitle: STRING, officialTitle: STRING>,
        statusModule: STRUCT<
            overallStatus: STRING,
            whyStopped: STRING,
            startDateStruct: STRUCT<date: STRING>,
            completionDateStruct: STRUCT<date: STRING>,
            primaryCompletionDateStruct: STRUCT<date: STRING>>,
        designModule: STRUCT<studyType: STRING, phases: ARRAY<STRING>, enrollmentInfo: STRUCT<count: INT>>,
        armsInterventionsModule: STRUCT<interventions: ARRAY<STRUCT<type: STRING, name: STRING>>>,
        sponsorCollaboratorsModule: STRUCT<
            leadSponsor: STRUCT<name: STRING, class: STRING>,
            collaborators: ARRAY<STRUCT<name: STRING, class: STRING>>>,
        conditionsModule: STRUCT<conditions: ARRAY<STRING>>,
        contactsLocationsModule: STRUCT<locations: ARRAY<STRUCT<
            facility: STRING, city: STRING, state: STRING, country: STRING, status: STRING>>>>,
    hasResults BOOLEAN
"""

# Top-level API response fields. All are read as strings to preserve unknown keys and isolate type mismatches.
RESPONSE_ENVELOPE = ("studies", "nextPageToken", "totalCount")

DELIVERY_SCHEMAS = {
    "api_responses": """
        run_id BIGINT, page_no INT, attempt INT, requested_at TIMESTAMP,
        page_token STRING, http_status INT, body STRING
    """,
    "page_files": "file_name STRING, modified_at TIMESTAMP, body STRING",
    "studies": f"record_id BIGINT, fetched_at TIMESTAMP, study STRUCT<{STUDY_SCHEMA}>",
    "removals": "request_id BIGINT, requested_at TIMESTAMP, entity STRING, entity_key STRING",
}

TRIAL_COLUMNS = {
    "nct_id": "STRING",
    "brief_title": "STRING",
    "official_title": "STRING",
    "overall_status": "STRING",
    "phase": "STRING",
    "study_type": "STRING",
    "enrollment_count": "INT",
    "start_date": "DATE",
    "completion_date": "DATE",
    "primary_completion_date": "DATE",
    "why_stopped": "STRING",
    "has_results": "BOOLEAN",
    "primary_intervention_type": "STRING",
    "primary_intervention_name": "STRING",
}

# Default catalog database for the six published tables.
DATABASE = "registry"

TABLE_SCHEMAS = {
    "trials": ", ".join(
        f"{name} {sql_type}" for name, sql_type in TRIAL_COLUMNS.items()
    ),
    "sponsors": "sponsor_id BIGINT, sponsor_name STRING, sponsor_class STRING",
    "conditions": "condition_id BIGINT, condition_name STRING",
    "locations": """
        location_id BIGINT, nct_id STRING, facility_name STRING,
        city STRING, state STRING, country STRING, status STRING
    """,
    "trial_sponsors": "nct_id STRING, sponsor_id BIGINT, lead_or_collaborator STRING",
    "trial_conditions": "nct_id STRING, condition_id BIGINT",
}

# Metadata stored alongside the six tables: row provenance, rejected records and ingestion history.
METADATA_SCHEMAS = {
    "trial_pages": "nct_id STRING, file_name STRING",
    "sponsor_pages": "sponsor_id BIGINT, file_name STRING",
    "rejects": "file_name STRING, study_no INT, reason STRING, nct_id STRING, raw_json STRING",
    "skipped_records": "delivery_id STRING, record_id BIGINT, nct_id STRING, reason STRING, raw_json STRING",
    "loaded_pages": "file_name STRING, loaded BIGINT, skipped BIGINT",
    "deliveries": "delivery_id STRING, digest STRING",
}
STORED_SCHEMAS = TABLE_SCHEMAS | METADATA_SCHEMAS

# Maximum value length per column, in code points.
LENGTH_LIMITS = {
    "trials": {
        "nct_id": 20,
        "overall_status": 50,
        "phase": 50,
        "study_type": 50,
        "primary_intervention_type": 50,
    },
    "sponsors": {"sponsor_name": 500, "sponsor_class": 50},
    "conditions": {"condition_name": 500},
    "locations": {"city": 200, "state": 200, "country": 100, "status": 50},
}
LINK_LENGTH_LIMITS = {"nct_id": 20, "lead_or_collaborator": 20}

PRIMARY_KEYS = {
    "trials": ("nct_id",),
    "sponsors": ("sponsor_id",),
    "conditions": ("condition_id",),
    "locations": ("location_id",),
    "trial_sponsors": ("nct_id", "sponsor_id", "lead_or_collaborator"),
    "trial_conditions": ("nct_id", "condition_id"),
}

# Bucket column per table: the join key for reports and the lookup key for deliveries. `locations` is not bucketed
# because an umbrella trial would create a skewed bucket that could not be split across tasks.
BUCKET_COLUMNS = {
    "trials": "nct_id",
    "sponsors": "sponsor_name",
    "conditions": "condition_name",
    "trial_sponsors": "nct_id",
    "trial_conditions": "nct_id",
    "trial_pages": "nct_id",
    "sponsor_pages": "sponsor_id",
}

# Sort column within each file, for tables not sorted by their bucket column. Lets filters skip Parquet pages.
SORT_COLUMNS = {"trials": "start_date", "locations": "country"}


def get_column_types(table: str) -> dict[str, str]:
    """Return a mapping of column name to SQL type for a stored table, in schema order."""
    return dict(column.split() for column in STORED_SCHEMAS[table].split(","))


def column_names(table: str) -> list[str]:
    return list(get_column_types(table))


class Entity(NamedTuple):
    """A parent table with its primary key (`key`), natural key (`name`) and child tables.

    `provenance` names the table that records the source page of each row.
    """

    kind: str
    table: str
    key: str
    name: str
    children: tuple[str, ...]
    provenance: str | None = None


TRIAL = Entity(
    "trial",
    "trials",
    "nct_id",
    "nct_id",
    ("locations", "trial_sponsors", "trial_conditions"),
    "trial_pages",
)
SPONSOR = Entity(
    "sponsor",
    "sponsors",
    "sponsor_id",
    "sponsor_name",
    ("trial_sponsors",),
    "sponsor_pages",
)
CONDITION = Entity(
    "condition", "conditions", "condition_id", "condition_name", ("trial_conditions",)
)
ENTITIES = (TRIAL, SPONSOR, CONDITION)
