"""Metrics on loaded and rejected studies, computed from the output of `validation.validate_pages`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    inline,
    lit,
    nvl,
    struct,
    transform,
    when,
)

from trialmart.functions.ratios import total
from trialmart.ingest.validation import is_loadable, is_rejected
from trialmart.operators.ordering import with_running_total


def count_studies_per_page(validated: DataFrame) -> DataFrame:
    """Count `loaded` and `skipped` studies per page. Duplicate ids count each time; an invalid page is one skip."""
    return validated.groupBy("file_name").agg(
        count_if(is_loadable()).alias("loaded"),
        count_if(is_rejected()).alias("skipped"),
    )


def build_load_metrics() -> dict[str, Column]:
    """Build the total file, loaded and skipped counts as aggregates to observe while writing the validated rows."""
    is_first_in_page = nvl("study_no", lit(0)) <= 1
    predicates = {
        "files_found": is_first_in_page,
        "total_loaded": is_loadable(),
        "total_skipped": is_rejected(),
    }
    return {name: count_if(predicate) for name, predicate in predicates.items()}


def progress(page_counts: DataFrame) -> DataFrame:
    """Add a running total of loaded studies to the per-page counts, ordered by file name."""
    return with_running_total(page_counts, ["file_name"], "loaded", "running_loaded")


def summarize_load(validated: DataFrame) -> DataFrame:
    """Return one row counting files found, studies loaded and skipped, and distinct sponsors and conditions loaded.

    Each row is exploded into one `(kind, name)` key per item it counts towards, so the pages are parsed only once.
    """

    def build_metric_key(metric_kind: str, name: Column) -> Column:
        return struct(lit(metric_kind).alias("kind"), name.alias("name"))

    page_key = build_metric_key("page", col("file_name"))
    loaded_keys = concat(
        array(page_key, build_metric_key("loaded", lit(""))),
        transform(
            "sponsors.sponsor_name", lambda name: build_metric_key("sponsor", name)
        ),
        transform("conditions", lambda name: build_metric_key("condition", name)),
    )
    rejected_keys = array(page_key, build_metric_key("skipped", lit("")))
    metric_keys = (
        when(is_loadable(), loaded_keys)
        .when(is_rejected(), rejected_keys)
        .otherwise(array(page_key))
    )

    kind = col("kind")
    return (
        validated.select(inline(metric_keys))
        .groupBy("kind", "name")
        .count()
        .agg(
            count_if(kind == "page").alias("files_found"),
            total(when(kind == "loaded", col("count"))).alias("total_loaded"),
            total(when(kind == "skipped", col("count"))).alias("total_skipped"),
            count_if(kind == "sponsor").alias("unique_sponsors"),
            count_if(kind == "condition").alias("unique_conditions"),
        )
    )
