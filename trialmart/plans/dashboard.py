"""End-to-end pipelines from new data to the dashboard's CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    expr,
    lit,
    monotonically_increasing_id,
)

from trialmart.maintenance.integrity import require_integrity
from trialmart.operators.rows import union_all
from trialmart.plans import upkeep
from trialmart.plans.export import ReportOutcome, export_reports, require_success
from trialmart.plans.load import full_refresh
from trialmart.reports import DASHBOARD_FILES
from trialmart.sources.csv_files import read_csv
from trialmart.sources.pages import read_pages
from trialmart.sources.scratch import materialize, scratch_scope
from trialmart.sources.store import Store
from trialmart.sources.tables import Tables


def load_and_export(
    pages_folder: str,
    store: Store,
    reports_folder: str,
    *,
    reuse_tables: bool = False,
    crlf: bool = False,
) -> list[ReportOutcome]:
    """Load the pages, check key and referential integrity, and export the twelve reports.

    The load is committed before the export begins. If the job is interrupted in between, `reuse_tables` resumes
    from the committed tables instead of reloading.
    """
    version = store.recover()
    if not (reuse_tables and version.number):
        version = full_refresh(read_pages(store.spark, pages_folder), store)
    tables = Tables.of(version)
    require_integrity(tables)
    return export_reports(store.spark, tables, reports_folder, crlf=crlf)


def _publish_reports(
    spark: SparkSession, tables: Tables, folder: str, record_column: str
) -> DataFrame:
    """Export the reports and return a snapshot of the written records, each with its `file_name` and `row_no`."""
    require_success(export_reports(spark, tables, folder))

    def read_report(file_name: str) -> DataFrame:
        columns = DASHBOARD_FILES[file_name](tables).columns
        # A multiline CSV file is read by a single task, so this id numbers its records in file order.
        return read_csv(
            spark,
            f"{folder}/{file_name}",
            ", ".join(f"{name} STRING" for name in columns),
        ).select(
            lit(file_name).alias("file_name"),
            (monotonically_increasing_id() + 1).cast("int").alias("row_no"),
            array_join(array(*columns), "|", "").alias(record_column),
        )

    return materialize(union_all(map(read_report, DASHBOARD_FILES)))


def update_dashboard(
    tables: Tables,
    records: DataFrame,
    removals: DataFrame,
    store: Store,
    reports_folder: str,
) -> DataFrame:
    """Merge a delivery into the tables, apply the removals, republish the reports and return a row-level diff of them.

    Changes are applied to `store`, which is initialized with a copy of the tables if it is new. The copy, merge and
    removals share one write and one commit. Retrying an interrupted call completes it without merging anything twice.
    """
    old_reports = _publish_reports(store.spark, tables, reports_folder, "old_record")
    draft = store.draft()
    with scratch_scope(store.spark):
        if not draft.holds("trials"):
            upkeep.stage_table_copies(draft, tables)
        upkeep.stage_delivery(draft, records)
        upkeep.stage_removals(draft, removals)
        updated_tables = Tables.of(draft.commit())
    new_reports = _publish_reports(
        store.spark, updated_tables, reports_folder, "new_record"
    )
    return old_reports.join(new_reports, ["file_name", "row_no"], "full").withColumn(
        "changed", expr("NOT old_record <=> new_record")
    )
