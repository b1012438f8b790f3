"""Run the streaming jobs as backfills over the tables in a data folder. Each returns its final output.

Rerunning a job with the same `output` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct

from trialmart.schemas import DELIVERY_SCHEMAS
from trialmart.sources.scratch import resolve_output_folder
from trialmart.sources.store import Store
from trialmart.sources.tables import Tables, open_tables, read_table
from trialmart.streaming import alerts, live_counts
from trialmart.streaming.backfill import stream_table
from trialmart.streaming.page_feed import start_page_archive_load
from trialmart.streaming.sinks import append_to_folder


def incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the page files in micro-batches and return each trial with its sponsor, condition and site counts."""
    store = Store(spark, resolve_output_folder(spark, output))
    landed_files = stream_table(
        spark, data_dir, "page_files", DELIVERY_SCHEMAS["page_files"], store.root
    )
    start_page_archive_load(landed_files, store).awaitTermination()

    tables = Tables.of(store.current())
    trials_df = tables.trials.select("nct_id", "overall_status", "has_results")
    child_tables = {
        "sponsor_links": "trial_sponsors",
        "condition_links": "trial_conditions",
        "site_rows": "locations",
    }
    for count_col, table in child_tables.items():
        trials_df = trials_df.join(
            tables[table].groupBy("nct_id").agg(count("*").alias(count_col)),
            "nct_id",
            "left",
        )
    return trials_df.fillna(0, list(child_tables))


def _stream_study_records(
    spark: SparkSession, data_dir: str, output: str, *modules: str
) -> DataFrame:
    """Stream all study records with only the required modules, since Spark does not prune a stream's schema."""
    protocol_col = struct(
        *(
            f"study.protocolSection.{module}"
            for module in ("identificationModule", *modules)
        )
    )
    pruned_df = read_table(spark, data_dir, "studies").withColumn(
        "study", struct(protocol_col.alias("protocolSection"))
    )
    return stream_table(
        spark, data_dir, "studies", pruned_df.schema.toNullable(), output
    )


def _backfill_totals(
    spark: SparkSession, data_dir: str, output: str | None, table: str, *modules: str
) -> DataFrame:
    store = Store(spark, resolve_output_folder(spark, output))
    num_cores = spark.sparkContext.defaultParallelism
    records = _stream_study_records(spark, data_dir, store.root, *modules)
    live_counts.start_totals_stream(
        table, records, store, state_partitions=num_cores
    ).awaitTermination()
    return store.current().read(table, live_counts.TOTALS_SCHEMAS[table])


def stream_status_mix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain trial counts per status, counting each trial under the status of its latest record."""
    return _backfill_totals(spark, data_dir, output, "status_mix", "statusModule")


def stream_sites_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain trial and site counts per country as revised studies replace their site lists."""
    return _backfill_totals(
        spark, data_dir, output, "sites_by_country", "contactsLocationsModule"
    )


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain counts of records, missing ids, distinct trials and first-seen trials per fetch day."""
    return _backfill_totals(spark, data_dir, output, "daily_intake")


def _backfill_events(events_df: DataFrame, folder: str) -> DataFrame:
    spark = events_df.sparkSession
    append_to_folder(
        events_df, folder, state_partitions=spark.sparkContext.defaultParallelism
    ).awaitTermination()
    return spark.read.schema(events_df.schema).parquet(folder)


def stream_termination_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for trials that are stored as active but reported as stopped in the feed."""
    folder = resolve_output_folder(spark, output)
    records = _stream_study_records(spark, data_dir, folder, "statusModule")
    return _backfill_events(
        alerts.detect_stopped_trials(records, open_tables(spark, data_dir).trials),
        folder,
    )


def stream_removed_refetched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect downloads that would reinsert a trial within 30 days after its removal was requested."""
    folder = resolve_output_folder(spark, output)
    removals = stream_table(
        spark, data_dir, "removals", DELIVERY_SCHEMAS["removals"], folder
    )
    return _backfill_events(
        alerts.detect_refetches_after_removal(
            _stream_study_records(spark, data_dir, folder), removals
        ),
        folder,
    )
