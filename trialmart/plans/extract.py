"""Extract studies into folders of page files, the input to a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, format_string, json_array_length, lit

from trialmart.ingest import responses
from trialmart.ingest.cohort import Cohort, paginate
from trialmart.sources.files import new_edition, write_text_files
from trialmart.sources.pages import (
    PAGE_SIZE,
    PUBLISHED_PAGES_FOLDER,
    page_file_name,
    read_page_tree,
    write_pages,
)
from trialmart.sources.scratch import scratch_scope


def extract_runs(response_log: DataFrame, output: str) -> DataFrame:
    """Write the pages of each logged run to `<output>/run_<run_id>/`. Reruns are idempotent.

    Reads the files back and returns one row for each: its run id, file name, study count and the run's outcome.
    """
    bodies, outcomes = (
        pages.withColumn("folder_name", format_string("run_%d", "run_id"))
        for pages in responses.select_saved_pages(response_log)
    )
    write_text_files(
        bodies.withColumn("path", concat_ws("/", "folder_name", "file_name")), output
    )

    written_pages = read_page_tree(response_log.sparkSession, output).select(
        "folder_name",
        "file_name",
        json_array_length("body").cast("bigint").alias("study_count"),
    )
    return written_pages.join(outcomes, ["folder_name", "file_name"]).select(
        "run_id", "file_name", "study_count", "outcome"
    )


def extract_cohort(
    records: DataFrame, output: str, cohort: Cohort, page_size: int = PAGE_SIZE
) -> str:
    """Write a cohort's studies as page files and return their folder. An empty cohort produces one empty page.

    The folder is always `<output>/page_files`. It is replaced atomically, so a load never reads pages from a
    previous or incomplete run.
    """
    spark = records.sparkSession
    with new_edition(spark, output, PUBLISHED_PAGES_FOLDER) as folder, scratch_scope(
        spark
    ):
        if not write_pages(
            paginate(records.filter(cohort.matches()), page_size), folder
        ):
            empty_page = spark.range(1).select(
                page_file_name(lit(1)).alias("file_name"), lit("[]").alias("body")
            )
            write_pages(empty_page, folder)
    return f"{output}/{PUBLISHED_PAGES_FOLDER}"
