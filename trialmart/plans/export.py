"""Write reports and other query results as CSV."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trialmart.concurrency import run_concurrently
from trialmart.reports import DASHBOARD_FILES, DECIMAL_PLACES, Report
from trialmart.reports.inputs import SharedTables
from trialmart.sources.csv_files import write_csv_file, write_csv_parts
from trialmart.sources.files import new_edition
from trialmart.sources.scratch import scratch_scope
from trialmart.sources.tables import Tables

log = logging.getLogger(__name__)


class ReportOutcome(NamedTuple):
    """The result of exporting one report: its row count on success, or the error on failure."""

    file_name: str
    row_count: int | None
    error: str | None


class ExportResult(NamedTuple):
    """The output folder and row count of a completed export."""

    folder: str
    row_count: int


def _with_fixed_decimals(df: DataFrame) -> DataFrame:
    decimal_types = {
        name: f"decimal(20, {scale})"
        for name, scale in DECIMAL_PLACES.items()
        if name in df.columns
    }
    return df.withColumns(
        {name: df[name].cast(sql_type) for name, sql_type in decimal_types.items()}
    )


def require_success(outcomes: list[ReportOutcome]) -> None:
    """Raise a `RuntimeError` listing the failed reports, if any."""
    if failures := [
        f"{outcome.file_name}: {outcome.error}" for outcome in outcomes if outcome.error
    ]:
        raise RuntimeError("; ".join(failures))


def export_reports(
    spark: SparkSession,
    tables: Tables,
    folder: str,
    reports: Mapping[str, Report] = DASHBOARD_FILES,
    *,
    crlf: bool = False,
) -> list[ReportOutcome]:
    """Write each report as a single CSV file in `folder`, overwriting any previous file.

    Reports run concurrently, and shared inputs are computed once; see `reports.inputs`.
    A failed report keeps its previous file and is returned with its error, without affecting the others.
    """
    shared_tables = SharedTables(tables)

    def export_report(file_name: str, report: Report) -> ReportOutcome:
        try:
            row_count = write_csv_file(
                _with_fixed_decimals(report(shared_tables)),
                f"{folder}/{file_name}",
                crlf=crlf,
            )
        except Exception as error:
            log.error("%s failed: %s", file_name, error)
            return ReportOutcome(file_name, None, f"{type(error).__name__}: {error}")
        log.info("%s: %d rows", file_name, row_count)
        return ReportOutcome(file_name, row_count, None)

    with scratch_scope(spark):
        return run_concurrently(
            spark,
            [partial(export_report, name, report) for name, report in reports.items()],
        )


def export_result(df: DataFrame, root: str) -> ExportResult:
    """Write a query result of any size to `<root>/csv` as ordered part files, replacing the previous export."""
    with new_edition(df.sparkSession, root, "csv") as staging_folder:
        result = ExportResult(f"{root}/csv", write_csv_parts(df, staging_folder))
    log.info("wrote %d rows to %s", result.row_count, result.folder)
    return result
