"""Queries on the raw inputs in a data directory: `api_responses`, `page_files` and `studies`."""

from pyspark.sql import DataFrame, SparkSession

from trialmart.codes import COMPLETED
from trialmart.ingest import (
    cohort,
    normalize,
    profiling,
    repeats,
    responses,
    statistics,
    validation,
)
from trialmart.ingest.records import clean_records
from trialmart.schemas import TRIAL_COLUMNS
from trialmart.sources.pages import read_page_archive, read_pages, unpacked_page_archive
from trialmart.sources.scratch import resolve_output_folder
from trialmart.sources.store import publish_table
from trialmart.sources.tables import read_table


def _read_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_table(spark, data_dir, "studies"))


def scan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every study in the logged responses, with the pagination fields of its response envelope."""
    return responses.received_studies(read_table(spark, data_dir, "api_responses"))


def reconcile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extraction run's failed requests and its shortfall against the total reported by the API."""
    return responses.reconcile_runs(read_table(spark, data_dir, "api_responses"))


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every element in a folder of page files, with its file, position and arrival order."""
    with unpacked_page_archive(spark, data_dir) as folder:
        return validation.list_arrival_order(read_pages(spark, folder))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types found in raw studies, showing which ones the load ignores."""
    return profiling.profile_json_keys(read_page_archive(spark, data_dir))


def load_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the files and studies that cannot be loaded, and list them with their rejection reasons."""
    rejects = validation.get_rejected_rows(
        validation.validate_pages(read_page_archive(spark, data_dir))
    )
    return publish_table(
        rejects, resolve_output_folder(spark, output), "rejects"
    ).select("file_name", "study_no", "reason")


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded and skipped studies per page file, with a running total of loaded studies."""
    return statistics.progress(
        statistics.count_studies_per_page(
            validation.validate_pages(read_page_archive(spark, data_dir))
        )
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary metrics of a load without writing any table."""
    return statistics.summarize_load(
        validation.validate_pages(read_page_archive(spark, data_dir))
    )


def study_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw study to one row for data exploration."""
    return profiling.profile(read_table(spark, data_dir, "studies"))


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reported date, returning it with its precision or the reason it is unusable."""
    return profiling.profile_dates(read_table(spark, data_dir, "studies"))


def resolve_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each study's array of phases to a single phase."""
    return profiling.profile_phases(read_table(spark, data_dir, "studies"))


def primary_intervention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervention stored for each study and the number of interventions dropped."""
    return profiling.profile_primary_interventions(
        read_table(spark, data_dir, "studies")
    )


def clean_sponsor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw sponsor spelling to its cleaned name."""
    return profiling.profile_sponsor_spellings(read_table(spark, data_dir, "studies"))


def approx_frequent_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent condition strings using a fixed-size sketch."""
    return profiling.estimate_frequent_conditions(
        read_table(spark, data_dir, "studies")
    )


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the records of completed phase 2 or 3 cancer studies."""
    return cohort.members(
        read_table(spark, data_dir, "studies"), cohort.Cohort(status=COMPLETED)
    )


def cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and trials in the phase 2 and 3 cancer cohort."""
    return cohort.size(read_table(spark, data_dir, "studies"), cohort.Cohort())


def flatten_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fourteen trial columns for every record that has a trial id, including duplicates."""
    return _read_clean_records(spark, data_dir).select("record_id", *TRIAL_COLUMNS)


def unnest_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sponsor mention with its cleaned name, class and role."""
    return normalize.explode_sponsors(_read_clean_records(spark, data_dir))


def unnest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every condition mention, verbatim."""
    return normalize.explode_conditions(_read_clean_records(spark, data_dir))


def unnest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every site with the id of its source record."""
    return normalize.explode_sites(_read_clean_records(spark, data_dir))


def table_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trials table: one row per trial id, taken from its first record."""
    return normalize.trials(_read_clean_records(spark, data_dir))


def table_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sponsors table, with ids assigned in order of first mention."""
    return normalize.sponsors(_read_clean_records(spark, data_dir))


def table_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conditions table, with ids assigned in order of first mention."""
    return normalize.conditions(_read_clean_records(spark, data_dir))


def table_trial_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link table between trials and sponsors, including the sponsor's role."""
    return normalize.trial_sponsors(_read_clean_records(spark, data_dir))


def table_trial_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link table between trials and conditions."""
    return normalize.trial_conditions(_read_clean_records(spark, data_dir))


def table_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the locations table, with ids assigned in arrival order."""
    return normalize.locations(_read_clean_records(spark, data_dir))


def repeat_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each study's duplicate records add to the tables, and which status the load ignores."""
    return repeats.summarize_duplicates(_read_clean_records(spark, data_dir))


def sponsor_class_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sponsors reported under multiple classes, with the stored class and the most frequent one."""
    return repeats.find_sponsor_class_conflicts(_read_clean_records(spark, data_dir))


def status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each trial's status history, with validity periods, and return it."""
    history = repeats.build_status_history(_read_clean_records(spark, data_dir))
    return publish_table(
        history, resolve_output_folder(spark, output), "status_history"
    )
