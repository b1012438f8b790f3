"""End-to-end jobs that run on a data folder. Each writes to `output` and returns a result based on the written data."""

import math
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit

from trialmart import schemas, views
from trialmart.analytics.names import find_similar_sponsor_names
from trialmart.codes import ANALYSIS_START
from trialmart.functions import fields
from trialmart.functions.lists import size_or_zero
from trialmart.ingest.cohort import Cohort
from trialmart.maintenance.counts import (
    profile_columns,
    count_rows_by_table,
    with_rows_deleted,
)
from trialmart.operators.joins import lookup_join
from trialmart.operators.rows import union_all, explode_with_position
from trialmart.plans import cluster, dashboard, dump, export, extract, load, upkeep
from trialmart.reports import DASHBOARD_FILES
from trialmart.sources.csv_files import read_csv
from trialmart.sources.pages import (
    list_pages,
    read_listed_pages,
    read_pages,
    unpacked_page_archive,
)
from trialmart.sources.scratch import materialize, resolve_output_folder, scratch_scope
from trialmart.sources.session_catalog import qualify_sql_name
from trialmart.sources.store import Store, Version
from trialmart.sources.tables import (
    Tables,
    open_tables,
    read_table,
    repartition_small_scan,
)


def extract_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each logged extraction run to a folder of page files and return the file listing."""
    responses_df = repartition_small_scan(
        read_table(spark, data_dir, "api_responses"), "run_id", "page_no"
    )
    return extract.extract_runs(responses_df, resolve_output_folder(spark, output))


def extract_cohort_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the phase 2 and 3 cancer cohort as page files and return the studies they contain."""
    folder = extract.extract_cohort(
        read_table(spark, data_dir, "studies"),
        resolve_output_folder(spark, output),
        Cohort(),
    )
    studies = from_json("body", f"ARRAY<STRUCT<{schemas.STUDY_SCHEMA}>>")
    studies_df = explode_with_position(
        read_pages(spark, folder), studies, "file_name"
    ).toDF("file_name", "study_no", "study")
    return studies_df.select(
        "file_name",
        "study_no",
        col(fields.NCT_ID).alias("nct_id"),
        col(fields.BRIEF_TITLE).alias("brief_title"),
        size_or_zero(fields.LOCATIONS).alias("site_entries"),
    )


def load_full_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fully reload the six tables and the quarantine table from the page files and return their row counts."""
    store = Store(spark, resolve_output_folder(spark, output))
    with unpacked_page_archive(spark, data_dir) as folder:
        version = load.full_refresh(read_pages(spark, folder), store)
    return count_rows_by_table(
        row_count={**Tables.of(version), load.REJECTS: version.read(load.REJECTS)}
    )


def resume_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate failure recovery: stop a load before its last commit, resume it, and return the `locations` table."""
    store = Store(spark, resolve_output_folder(spark, output))
    with unpacked_page_archive(spark, data_dir) as folder:
        pages_df = list_pages(spark, folder)
        batch_size = max(math.ceil(pages_df.count() / 2), 1)
        batches = load.plan_pending_batches(pages_df, store, batch_size)
        for batch in batches:
            draft = store.draft()
            load.stage_pages(draft, read_listed_pages(batch))
            if batch is not batches[-1]:
                draft.commit()
        return Tables.of(load.resume(pages_df, store, batch_size)).locations


def normalize_studies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the parsed studies into the six tables of a store and return their row counts."""
    store = Store(spark, resolve_output_folder(spark, output))
    version = upkeep.merge_delivery(read_table(spark, data_dir, "studies"), store)
    return count_rows_by_table(row_count=Tables.of(version))


def _apply_delivery_to_copy(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    stage_fn: Callable,
    delivery_table: str,
) -> DataFrame:
    """Apply a delivery to a copy of the six tables and return the row counts before and after."""
    source_tables = open_tables(spark, data_dir)
    draft = Store(spark, resolve_output_folder(spark, output)).draft(empty=True)
    with scratch_scope(spark):
        upkeep.stage_table_copies(draft, source_tables)
        stage_fn(draft, read_table(spark, data_dir, delivery_table))
        return count_rows_by_table(
            rows_before=source_tables, rows_after=Tables.of(draft.commit())
        )


def merge_studies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the delivered studies into a copy of the six tables and count the rows added to each."""
    counts_df = _apply_delivery_to_copy(
        spark, data_dir, output, upkeep.stage_delivery, "studies"
    )
    rows_added = (col("rows_after") - col("rows_before")).alias("rows_added")
    return counts_df.select("table_name", "rows_before", rows_added, "rows_after")


def cascade_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the removal requests to a copy of the six tables and count the rows deleted from each."""
    return with_rows_deleted(
        _apply_delivery_to_copy(
            spark, data_dir, output, upkeep.stage_removals, "removals"
        )
    )


def _profile_published_tables(version: Version, edition: int) -> DataFrame:
    """Eagerly profile the published tables, reading each both by catalog name and by path.

    Each access method resolves its own files and schema. If both match, the files are scanned only once.
    """
    spark, profiles = version.spark, []
    for table in schemas.TABLE_SCHEMAS:
        catalog_df = spark.sql(
            f"SELECT * FROM {qualify_sql_name(version.database, table)}"
        )
        path_df = spark.read.parquet(version.path(table), recursiveFileLookup=True)
        is_same_scan = catalog_df.dtypes == path_df.dtypes and set(
            catalog_df.inputFiles()
        ) == set(path_df.inputFiles())
        scans = (
            [(catalog_df, ["name", "path"])]
            if is_same_scan
            else [(catalog_df, ["name"]), (path_df, ["path"])]
        )
        for df, access_methods in scans:
            access = explode(lit(access_methods)).alias("access")
            label_columns = (
                lit(edition).alias("edition"),
                access,
                lit(table).alias("table_name"),
            )
            profiles.append(profile_columns(df).select(*label_columns, "*"))
    return materialize(union_all(profiles))


def publish_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the six tables by name and path, republish them after the removals, and profile both versions."""
    # A run in scratch space uses a unique database so that it cannot replace the real catalog entries.
    database = schemas.DATABASE if output else f"{schemas.DATABASE}_{uuid.uuid4().hex}"
    store = Store(spark, resolve_output_folder(spark, output))
    initial_profile_df = _profile_published_tables(
        upkeep.import_tables(open_tables(spark, data_dir), store, database), 1
    )
    return initial_profile_df.union(
        _profile_published_tables(
            upkeep.apply_removals(read_table(spark, data_dir, "removals"), store), 2
        )
    )


def relational_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six tables as CSV for a database bulk load and count the written and rejected rows."""
    return dump.dump_tables(
        spark, open_tables(spark, data_dir), resolve_output_folder(spark, output)
    )


def export_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the twelve dashboard reports as CSV files and return the row count and status of each."""
    results = export.export_reports(
        spark, open_tables(spark, data_dir), resolve_output_folder(spark, output)
    )
    results_table = pa.Table.from_pylist([result._asdict() for result in results])
    return spark.createDataFrame(
        results_table, "file_name STRING, row_count BIGINT, error STRING"
    ).select("file_name", "row_count", col("error").isNull().alias("succeeded"))


def export_trials_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the trials since 2010, including free-text columns, as sorted CSV and read them back."""
    trials_df = views.filter_trials_by_start_date(
        open_tables(spark, data_dir), ANALYSIS_START
    ).select(
        "nct_id",
        "brief_title",
        "official_title",
        "why_stopped",
        "start_date",
        "enrollment_count",
        "has_results",
    )
    result = export.export_result(
        trials_df.orderBy("nct_id"), resolve_output_folder(spark, output)
    )
    return read_csv(spark, result.folder, trials_df.schema)


def pages_to_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the page files, export the dashboard reports, and read back the completion rates by sponsor class."""
    root = resolve_output_folder(spark, output)
    store = Store(spark, f"{root}/tables")
    with unpacked_page_archive(spark, data_dir) as folder:
        export.require_success(
            dashboard.load_and_export(folder, store, f"{root}/reports")
        )

    file_name = "q2_1_class_completion_rates.csv"
    schema = DASHBOARD_FILES[file_name](Tables.of(store.current())).schema
    # The report excludes null sponsor classes, so an empty CSV field can only be the empty string.
    return read_csv(spark, f"{root}/reports/{file_name}", schema).fillna(
        {"sponsor_class": ""}
    )


def refresh_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the delivery and the removals to a copy of the tables, and compare the reports before and after."""
    root = resolve_output_folder(spark, output)
    tables = open_tables(spark, data_dir)
    records_df = read_table(spark, data_dir, "studies")
    removals_df = read_table(spark, data_dir, "removals")
    return dashboard.update_dashboard(
        tables,
        records_df,
        removals_df,
        Store(spark, f"{root}/tables"),
        f"{root}/reports",
    )


def cluster_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the six tables clustered by their lookup columns and report which files contain each value."""
    return cluster.cluster_tables(
        open_tables(spark, data_dir), Store(spark, resolve_output_folder(spark, output))
    )


def consolidate_sponsors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all sponsors with near-duplicate names and map each original ID to its surviving ID."""
    tables = open_tables(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output))
    version = upkeep.consolidate_sponsors(
        tables, find_similar_sponsor_names(tables), store
    )
    link_counts_df = (
        version.read("trial_sponsors")
        .groupBy("sponsor_id")
        .count()
        .toDF("survivor_id", "survivor_links")
    )
    survivors_df = version.read(upkeep.SPONSOR_SURVIVORS).drop("sponsor_name")
    return lookup_join(survivors_df, link_counts_df, ["survivor_id"], "left").fillna(
        0, ["survivor_links"]
    )
