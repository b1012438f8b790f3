"""Command-line interface: `python -m trialmart <command> ...`. Paths may be local or shared storage URIs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from trialmart import catalog, schemas
from trialmart.ingest import statistics
from trialmart.ingest.cohort import Cohort
from trialmart.ingest.records import clean_records
from trialmart.maintenance import changes, integrity
from trialmart.maintenance.counts import count_rows_by_table
from trialmart.plans import cluster, dashboard, dump, export, extract, load, upkeep
from trialmart.session import build_session
from trialmart.sources.pages import PAGE_SIZE, list_pages, read_pages
from trialmart.sources.scratch import scratch_scope
from trialmart.sources.session_catalog import qualify_sql_name
from trialmart.sources.store import Store, Version, publish_table
from trialmart.sources.tables import (
    FILES_PER_BATCH,
    Tables,
    open_tables,
    read_with_table_schema,
    stream_with_delivery_schema,
)
from trialmart.streaming import alerts, live_counts
from trialmart.streaming.page_feed import follow_pages
from trialmart.streaming.sinks import append_to_folder

Args = argparse.Namespace
Handler = Callable[[SparkSession, Args], int | None]

_ARGUMENTS = {
    "log": {"help": "Parquet log of requests"},
    "studies": {"help": "Parquet table of decoded study records"},
    "removals": {"help": "Parquet table of removal requests"},
    "pairs": {"help": "Parquet table of approved pairs (sponsor_id_a, sponsor_id_b)"},
    "pages": {"help": "folder of page files"},
    "store": {"help": "store of the six tables"},
    "tables": {"help": "store, or folder of <table>.parquet"},
    "data": {
        "help": "folder of <table>.parquet; a store will do for queries on the six tables"
    },
    "output": {"help": "folder to write to"},
    "statement": {"help": "Spark SQL over the six tables"},
    "name": {"help": "name of a query; see the command 'queries'"},
    "counts": {"choices": list(live_counts.TOTALS_SCHEMAS)},
    "--term": {"default": Cohort.term, "help": "text that a condition must contain"},
    "--phases": {
        "nargs": "*",
        "default": Cohort.phases,
        "help": "phases to keep; give none for any",
    },
    "--status": {"help": "overall status to keep"},
    "--page-size": {"type": int, "default": PAGE_SIZE},
    "--pages-per-commit": {"type": int, "default": load.PAGES_PER_COMMIT},
    "--drop-repeats": {
        "action": "store_true",
        "help": "ignore the sponsors, conditions and sites of repeats",
    },
    "--delivery-id": {
        "help": "name under which the delivery is merged only once (default: a digest of it)"
    },
    "--dry-run": {"action": "store_true", "help": "only count the rows that would go"},
    "--reuse-tables": {
        "action": "store_true",
        "help": "skip the load if the store already holds one",
    },
    "--buckets": {
        "type": int,
        "help": "buckets per table (default: growing with the number of trials)",
    },
    "--database": {
        "default": schemas.DATABASE,
        "help": "database in which SQL finds the six tables",
    },
    "--crlf": {
        "action": "store_true",
        "help": "end the records of the reports with CRLF instead of LF",
    },
    "--interval": {
        "help": "keep running and look for new data this often, e.g. '1 minute'"
    },
    "--state-partitions": {
        "type": int,
        "help": "partitions of the stream's state; fixed by its first run",
    },
    "--salts": {
        "type": int,
        "default": alerts.NUM_SALTS,
        "help": "tasks per hot trial; keep it the same across runs",
    },
    "--max-lateness-days": {
        "type": float,
        "help": "forget what only data later than this could match",
    },
    "--files-per-batch": {"type": int, "default": FILES_PER_BATCH},
    "--rows-per-file": {"type": int, "default": cluster.ROWS_PER_FILE},
    "--by": {
        "nargs": "*",
        "default": [],
        "metavar": "TABLE=COLUMN",
        "help": "other lookup columns than the usual",
    },
    "--output": {"help": "where a query that writes keeps its tables, files or model"},
    "--csv": {
        "metavar": "FOLDER",
        "help": "export the whole result instead of showing its first rows",
    },
    "--rows": {"type": int, "default": 20, "help": "number of rows to show"},
}


def _show_row_counts(version: Version) -> None:
    count_rows_by_table(row_count=Tables.of(version)).orderBy("table_name").show()


def _require_tables(store: Store) -> Tables:
    version = store.recover()
    if "trials" not in version.tables:
        raise SystemExit(f"nothing has been loaded into {store.root}")
    return Tables.of(version)


def _show_or_export(df: DataFrame, args: Args) -> None:
    if args.csv:
        exported = export.export_result(df, args.csv)
        print(f"{exported.row_count} rows in {exported.folder}")
    else:
        df.show(args.rows, truncate=60)


def _print_outcomes(outcomes: list[export.ReportOutcome]) -> int:
    for file_name, row_count, error in outcomes:
        print(f"{file_name}: {error or f'{row_count} rows'}")
    return int(any(outcome.error for outcome in outcomes))


def _extract(spark: SparkSession, args: Args) -> None:
    """Save the pages of each logged extraction run."""
    page_outcomes = extract.extract_runs(
        read_with_table_schema(spark, args.log, "api_responses"), args.output
    )
    page_outcomes.groupBy("outcome").count().withColumnRenamed("count", "pages").show()


def _cohort(spark: SparkSession, args: Args) -> None:
    """Extract a cohort from a registry dump and save it as page files."""
    cohort = Cohort(args.term, tuple(args.phases), args.status)
    print(
        extract.extract_cohort(
            read_with_table_schema(spark, args.studies, "studies"),
            args.output,
            cohort,
            args.page_size,
        )
    )


def _load(spark: SparkSession, args: Args) -> None:
    """Run a full refresh of a store from a directory of page files."""
    pages = read_pages(spark, args.pages)
    store = Store(spark, args.store, args.buckets)
    _show_row_counts(load.full_refresh(pages, store, drop_repeats=args.drop_repeats))


def _resume(spark: SparkSession, args: Args) -> None:
    """Incrementally load new pages into a store in batches; rerun to resume after an interruption."""
    store = Store(spark, args.store, args.buckets)
    _show_row_counts(
        load.resume(list_pages(spark, args.pages), store, args.pages_per_commit)
    )


def _progress(spark: SparkSession, args: Args) -> None:
    """List the pages in a store with their counts of loaded and skipped studies."""
    page_counts = Store(spark, args.store).current().read(load.LOADED_PAGES)
    _show_or_export(statistics.progress(page_counts).orderBy("file_name"), args)


def _export(spark: SparkSession, args: Args) -> int:
    """Write the twelve dashboard reports as CSV files."""
    return _print_outcomes(
        export.export_reports(
            spark, open_tables(spark, args.tables), args.output, crlf=args.crlf
        )
    )


def _refresh(spark: SparkSession, args: Args) -> int:
    """Load pages, validate the tables and export the reports in a single run."""
    store = Store(spark, args.store, args.buckets)
    options = {"reuse_tables": args.reuse_tables, "crlf": args.crlf}
    return _print_outcomes(
        dashboard.load_and_export(args.pages, store, args.output, **options)
    )


def _import(spark: SparkSession, args: Args) -> None:
    """Copy six existing Parquet tables into a store."""
    _show_row_counts(
        upkeep.import_tables(
            open_tables(spark, args.tables), Store(spark, args.store, args.buckets)
        )
    )


def _publish(spark: SparkSession, args: Args) -> None:
    """Copy the six tables to fixed paths and register them in the catalog."""
    store = Store(spark, args.output, args.buckets)
    _show_row_counts(
        upkeep.import_tables(open_tables(spark, args.tables), store, args.database)
    )


def _register_tables(spark: SparkSession, args: Args) -> None:
    """Register a store's tables in the catalog and print the DDL to register them in other sessions."""
    version = upkeep.register_catalog_tables(Store(spark, args.store), args.database)
    print(f"CREATE DATABASE IF NOT EXISTS {qualify_sql_name(args.database)};")
    for table in schemas.TABLE_SCHEMAS:
        print(
            f"\n{version.definition(table).statement(qualify_sql_name(args.database, table))};"
        )


def _dump_csv(spark: SparkSession, args: Args) -> None:
    """Write the six tables as CSV for a database bulk load, quarantining rows it would reject."""
    dump.dump_tables(spark, open_tables(spark, args.tables), args.output).orderBy(
        "table_name", "outcome"
    ).show(24)


def _merge_delivery(spark: SparkSession, args: Args) -> None:
    """Merge a delivery of decoded studies into a store."""
    records = read_with_table_schema(spark, args.studies, "studies")
    _show_row_counts(
        upkeep.merge_delivery(records, Store(spark, args.store), args.delivery_id)
    )


def _update_trials(spark: SparkSession, args: Args) -> None:
    """Update stored trial rows from their latest delivered records."""
    _show_row_counts(
        upkeep.update_trials(
            read_with_table_schema(spark, args.studies, "studies"),
            Store(spark, args.store),
        )
    )


def _delete(spark: SparkSession, args: Args) -> None:
    """Delete the requested trials, sponsors and conditions from a store, cascading to dependent rows."""
    removals = read_with_table_schema(spark, args.removals, "removals")
    store = Store(spark, args.store)
    if args.dry_run:
        upkeep.preview_removals(removals, store).orderBy("table_name").show()
    else:
        _show_row_counts(upkeep.apply_removals(removals, store))


def _update(spark: SparkSession, args: Args) -> None:
    """Merge a delivery, apply removals and republish the reports; list the report rows that changed."""
    records = read_with_table_schema(spark, args.studies, "studies")
    removals = read_with_table_schema(spark, args.removals, "removals")
    store = Store(spark, args.store)
    report_diff = dashboard.update_dashboard(
        _require_tables(store), records, removals, store, args.output
    )
    _show_or_export(report_diff.filter("changed").orderBy("file_name", "row_no"), args)


def _diff(spark: SparkSession, args: Args) -> None:
    """Write a change log of the differences between a delivery and the stored trials."""
    records = clean_records(read_with_table_schema(spark, args.studies, "studies"))
    differences = changes.delivery_changes(open_tables(spark, args.tables), records)
    publish_table(differences, args.output, "delivery_changes").groupBy(
        "item"
    ).count().orderBy("item").show()


def _merge_sponsors(spark: SparkSession, args: Args) -> None:
    """Merge the approved pairs of sponsors in a store."""
    store = Store(spark, args.store)
    pairs = spark.read.parquet(args.pairs)
    _show_row_counts(upkeep.consolidate_sponsors(_require_tables(store), pairs, store))


def _cluster(spark: SparkSession, args: Args) -> None:
    """Write a copy of the six tables clustered by their lookup columns, and list the output files."""
    store = Store(spark, args.output)
    cluster_cols = dict(spec.split("=", 1) for spec in args.by)
    cluster.cluster_tables(
        open_tables(spark, args.tables), store, cluster_cols, args.rows_per_file
    )
    _show_or_export(
        store.current()
        .read(cluster.FILE_RANGES_TABLE)
        .orderBy("table_name", "file_no"),
        args,
    )


def _dedupe_sites(spark: SparkSession, args: Args) -> None:
    """Deduplicate a store's sites to one row per trial and site."""
    _show_row_counts(upkeep.drop_repeated_sites(Store(spark, args.store)))


def _compact(spark: SparkSession, args: Args) -> None:
    """Compact tables that repeated commits have fragmented into small files."""
    _show_row_counts(upkeep.compact(Store(spark, args.store, args.buckets)))


def _list_unused_folders(spark: SparkSession, args: Args) -> None:
    """List the directories in a store that its current version does not reference."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)


def _audit(spark: SparkSession, args: Args) -> int:
    """Count primary key, unique name and foreign key violations; exit non-zero if there are any."""
    findings = sorted(integrity.audit(open_tables(spark, args.tables)).collect())
    for table, rule, violations in findings:
        print(f"{table}.{rule}: {violations}")
    return int(any(finding.violations for finding in findings))


def _run_sql(spark: SparkSession, args: Args) -> None:
    """Run a SQL statement on the six tables."""
    open_tables(spark, args.tables).create_views()
    _show_or_export(spark.sql(args.statement), args)


def _run_query(spark: SparkSession, args: Args) -> None:
    """Run a built-in query."""
    query = catalog.queries().get(args.name)
    if query is None:
        raise SystemExit(f"there is no query {args.name!r}")
    if args.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} writes nothing itself; use --csv to keep its result"
        )
    _show_or_export(
        (
            query(spark, args.data, args.output)
            if args.output
            else query(spark, args.data)
        ),
        args,
    )


def _stream_pages(spark: SparkSession, args: Args) -> None:
    """Stream page files into a store as they arrive."""
    follow_pages(
        args.pages, Store(spark, args.store), args.pages_per_commit, args.interval
    ).awaitTermination()


def _stream_counts(spark: SparkSession, args: Args) -> None:
    """Incrementally update a table of counts from a stream of study records."""
    records = stream_with_delivery_schema(
        spark, args.studies, "studies", args.files_per_batch
    )
    store = Store(spark, args.output)
    live_counts.start_totals_stream(
        args.counts, records, store, args.interval, args.state_partitions
    ).awaitTermination()


def _stream_stop_alerts(spark: SparkSession, args: Args) -> None:
    """Append an alert when incoming records report that an active trial has stopped."""
    records = stream_with_delivery_schema(
        spark, args.studies, "studies", args.files_per_batch
    )
    stop_alerts = alerts.detect_stopped_trials(
        records, open_tables(spark, args.tables).trials
    )
    append_to_folder(
        stop_alerts, args.output, args.interval, args.state_partitions
    ).awaitTermination()


def _stream_refetches(spark: SparkSession, args: Args) -> None:
    """Append an alert for incoming records that would reinsert a deleted trial."""
    records = stream_with_delivery_schema(
        spark, args.studies, "studies", args.files_per_batch
    )
    removals = stream_with_delivery_schema(
        spark, args.removals, "removals", args.files_per_batch
    )
    max_lateness = (
        None
        if args.max_lateness_days is None
        else timedelta(days=args.max_lateness_days)
    )
    refetch_alerts = alerts.detect_refetches_after_removal(
        records, removals, max_lateness=max_lateness, salts=args.salts
    )
    append_to_folder(
        refetch_alerts, args.output, args.interval, args.state_partitions
    ).awaitTermination()


_COMMANDS: dict[str, Handler] = {
    "extract log output": _extract,
    "cohort studies output --term --phases --status --page-size": _cohort,
    "load pages store --drop-repeats --buckets": _load,
    "resume pages store --pages-per-commit --buckets": _resume,
    "progress store --csv --rows": _progress,
    "export tables output --crlf": _export,
    "refresh pages store output --reuse-tables --buckets --crlf": _refresh,
    "import tables store --buckets": _import,
    "publish tables output --database --buckets": _publish,
    "register store --database": _register_tables,
    "dump tables output": _dump_csv,
    "merge studies store --delivery-id": _merge_delivery,
    "revise studies store": _update_trials,
    "delete removals store --dry-run": _delete,
    "update studies removals store output --csv --rows": _update,
    "diff studies tables output": _diff,
    "consolidate pairs store": _merge_sponsors,
    "cluster tables output --by --rows-per-file --csv --rows": _cluster,
    "dedupe-sites store": _dedupe_sites,
    "compact store --buckets": _compact,
    "unused store": _list_unused_folders,
    "audit tables": _audit,
    "sql tables statement --csv --rows": _run_sql,
    "query name data --output --csv --rows": _run_query,
    "follow-pages pages store --pages-per-commit --interval": _stream_pages,
    "follow-counts counts studies output --interval --files-per-batch --state-partitions": _stream_counts,
    "follow-stops studies tables output --interval --files-per-batch --state-partitions": _stream_stop_alerts,
    "follow-refetches studies removals output --interval --files-per-batch --state-partitions --salts"
    " --max-lateness-days": _stream_refetches,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trialmart", description="Load and analyse a clinical study registry."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for usage, handler in _COMMANDS.items():
        name, *arguments = usage.split()
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in catalog.queries().items():
            print(f"{name:30}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trialmart").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    with scratch_scope(spark):
        return args.handler(spark, args) or 0
