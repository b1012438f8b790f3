"""A directory of plain Parquet tables with atomic multi-table commits.

    <root>/trials/part-....parquet      exactly the current rows, readable by any Parquet reader
    <root>/_pending/<id>/               staged files that are not yet committed
    <root>/_commits/0000000007.json     job progress and the file moves that produced version 7
    <root>/_earlier/0000000007/         files superseded by version 7

Parquet has no cross-table transactions, so a job stages its files, records their destinations in a small commit
file, and only then moves them into place. If it fails before writing the commit file, nothing has changed; if it
fails after, the next job completes the moves. Nothing is ever deleted; `Store.unused_folders` lists what is safe
to delete.
"""

import json
import math
import uuid
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from trialmart import schemas
from trialmart.concurrency import run_concurrently
from trialmart.operators.rows import union_all
from trialmart.sources import files, session_catalog
from trialmart.sources.scratch import materialize, scratch_scope
from trialmart.sources.session_catalog import (
    BucketSpec,
    TableDefinition,
    qualify_sql_name,
)

TRIALS_PER_BUCKET = 500_000
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000
# A load with more than this fraction of the store's trials is a bulk load, comparable in size to the stored tables.
BULK_SHARE = 0.1


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the store after this job read it."""


class UnfinishedCommitError(RuntimeError):
    """A commit's file moves are still in progress or were interrupted."""


def _commit_path(root: str, version_number: int) -> str:
    return f"{root}/_commits/{version_number:010d}.json"


@dataclass(frozen=True)
class Version:
    """A snapshot of a store after one commit. Its scans stay valid until a later commit replaces their files.

    `tables` maps each table to its bucket count (0 if unbucketed), and `expected_trials` is the trial count the
    buckets are sized for. `marks` holds the job progress committed with the data. `database`, if set, is the SQL
    database in which the six registry tables are registered.
    """

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, int] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    expected_trials: int = 0
    database: str | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def buckets(self, table: str) -> BucketSpec | None:
        bucket_count = self.tables.get(table)
        return (
            BucketSpec(schemas.BUCKET_COLUMNS[table], bucket_count)
            if bucket_count
            else None
        )

    def definition(self, table: str) -> TableDefinition:
        location = files.qualify_path(self.spark, self.path(table))
        return TableDefinition(
            schemas.STORED_SCHEMAS[table], location, self.buckets(table)
        )

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. A table that was never written reads as empty if its schema is declared or provided."""
        schema = schema or schemas.STORED_SCHEMAS.get(table)
        if self.buckets(table):
            return session_catalog.read_bucketed_table(
                self.spark, self.definition(table)
            )
        if table in self.tables:
            return (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(self.path(table))
        if schema is None:
            raise LookupError(f"{self.root} holds no table {table!r}")
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
        return self.spark.createDataFrame([], schema).limit(0)

    def register(self, database: str) -> None:
        """Register the six registry tables as `<database>.<table>` in the session catalog or its metastore."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualify_sql_name(database)}")
        for table in filter(self.tables.__contains__, schemas.TABLE_SCHEMAS):
            session_catalog.register_table(
                self.spark, qualify_sql_name(database, table), self.definition(table)
            )


@dataclass(frozen=True)
class _TableEdit:
    """Pending changes to a table: its stored rows (if `keeps_stored`), minus `removed` keys, plus `added` rows."""

    keeps_stored: bool = False
    removed: tuple[DataFrame, ...] = ()
    added: tuple[DataFrame, ...] = ()


class Draft:
    """The uncommitted next version of a store. Changes accumulate lazily, so `write` writes each table only once.

    Multiple threads may modify a draft as long as they work on different tables.
    """

    def __init__(self, previous: Version, *, empty: bool, bucket_count: int | None):
        self.spark = previous.spark
        self.database = previous.database
        self._previous = previous
        self._base = (
            replace(previous, tables={}, marks={}, expected_trials=0)
            if empty
            else previous
        )
        self.marks, self._tables = dict(self._base.marks), dict(self._base.tables)
        self._expected_trials = self._base.expected_trials
        self._arriving_trials = 0
        self._buckets_may_grow = (
            bucket_count is None and self._base.tables.get("trials") != 0
        )
        self._bucket_count = (
            max(previous.tables.values(), default=0)
            if bucket_count is None
            else bucket_count
        )
        self._pending = f"_pending/{previous.number + 1:010d}-{uuid.uuid4().hex}"
        self._scans: dict[str, DataFrame] = {}
        self._edits: dict[str, _TableEdit] = {}
        self._moves: dict[str, list[tuple[str, str]]] = {}

    def _stored(self, table: str, schema: str | None = None) -> DataFrame:
        if table not in self._scans:
            self._scans[table] = self._base.read(table, schema)
        return self._scans[table]

    def _edit(self, table: str) -> _TableEdit:
        if table in self._moves:
            raise RuntimeError(
                f"{table} is already written; commit before changing it again"
            )
        return self._edits.setdefault(
            table, _TableEdit(keeps_stored=table in self._base.tables)
        )

    def _stored_buckets(self, table: str) -> BucketSpec | None:
        return self._base.buckets(table) if self._edits[table].keeps_stored else None

    def _join(
        self, table: str, df: DataFrame, keys_df: DataFrame, how: str
    ) -> DataFrame:
        bucket_spec = self._stored_buckets(table)
        # Align the keys with the buckets, or Spark shuffles the table when the keys have more partitions than it does.
        aligned_keys_df = (
            bucket_spec.deal(keys_df)
            if bucket_spec and keys_df.columns == [bucket_spec.column]
            else keys_df
        )
        return df.join(aligned_keys_df, keys_df.columns, how).select(*df.columns)

    def _without_removed(self, table: str, df: DataFrame) -> DataFrame:
        for keys_df in self._edits[table].removed:
            df = self._join(table, df, keys_df, "left_anti")
        return df

    def holds(self, table: str) -> bool:
        """Return whether the table is already stored or has pending rows."""
        return table in self._tables or bool(self._edit(table).added)

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table with its pending changes applied."""
        edit = self._edit(table)
        if edit.added and not edit.keeps_stored:
            return union_all(edit.added)
        return union_all(
            [self._without_removed(table, self._stored(table, schema)), *edit.added]
        )

    def matching(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Prefilter a table to the rows that can match `keys_df`. A table bucketed by the join key is not shuffled.

        For a bulk load, an unbucketed table is returned unfiltered: the semi join would cost another pass over the
        input and the same shuffle as the join itself.
        """
        df = self.read(table)
        if (
            self._arriving_trials > BULK_SHARE * self._expected_trials
            and not self._stored_buckets(table)
        ):
            return df
        return self._join(table, df, keys_df.distinct(), "left_semi")

    def expect_trials(self, incoming_count: int) -> None:
        """Size the buckets for `incoming_count` more trials before they are added, unless the bucket count is fixed.

        Tables that outgrow their buckets are rewritten with at least twice as many, which keeps rebucketing rare.
        A store is unbucketed if no job has declared its expected size.
        """
        self._arriving_trials = incoming_count
        self._expected_trials += incoming_count
        required_buckets = min(
            math.ceil(max(self._expected_trials, 1) / TRIALS_PER_BUCKET), MAX_BUCKETS
        )
        if required_buckets > self._bucket_count and self._buckets_may_grow:
            self._bucket_count = max(
                required_buckets, min(2 * self._bucket_count, MAX_BUCKETS)
            )
            for table in filter(self._base.buckets, self._base.tables):
                # Read as plain Parquet: a bucketed scan would limit joins with the new rows to one task per old bucket.
                self._scans[table] = self.spark.read.schema(
                    schemas.STORED_SCHEMAS[table]
                ).parquet(self._base.path(table))
                self.replace(table, self.read(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table. If the table has a declared schema, only those columns are kept."""
        edit = self._edit(table)
        projected_df = (
            df.select(*schemas.column_names(table))
            if table in schemas.STORED_SCHEMAS
            else df
        )
        self._edits[table] = replace(edit, added=(*edit.added, projected_df))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with `df`."""
        self._edits[table] = _TableEdit()
        self.append(table, df)

    def remove(self, table: str, keys_df: DataFrame) -> None:
        """Delete rows that match `keys_df` on all of its columns. Only files containing a match are rewritten."""
        edit = self._edit(table)
        added = tuple(self._join(table, df, keys_df, "left_anti") for df in edit.added)
        self._edits[table] = replace(
            edit,
            removed=(*edit.removed, keys_df) if edit.keeps_stored else (),
            added=added,
        )

    def new_folder(self, name: str) -> str:
        """Return a staging path whose files will replace `<root>/<name>` on commit."""
        if name not in self._previous.tables and files.exists(
            self.spark, self._base.path(name)
        ):
            raise FileExistsError(
                f"{self._base.path(name)} is not a table of this store; choose another folder"
            )
        self._tables[name], self._moves[name] = 0, [
            *self._retirement(name),
            (f"{self._pending}/_new/{name}", name),
        ]
        return self._base.path(f"{self._pending}/_new/{name}")

    def _retirement(self, table: str) -> list[tuple[str, str]]:
        return (
            [(table, f"{self._pending}/{table}")]
            if table in self._previous.tables
            else []
        )

    def _write_files(
        self, table: str, dfs: list[DataFrame], folder: str, *, even_if_empty: bool
    ) -> list[str]:
        sort_column = schemas.SORT_COLUMNS.get(table)
        bucket_count = self._tables[table]
        if not bucket_count:
            df = union_all(dfs)
            (df.sortWithinPartitions(sort_column) if sort_column else df).write.parquet(
                folder
            )
        else:
            bucket_spec = BucketSpec(schemas.BUCKET_COLUMNS[table], bucket_count)
            session_catalog.write_bucketed_table(
                union_all(map(bucket_spec.deal, dfs)),
                folder,
                bucket_spec,
                sort_column or bucket_spec.column,
            )
            if even_if_empty and not files.data_file_names(self.spark, folder):
                session_catalog.write_empty_bucket(dfs[0], folder)
        return files.data_file_names(self.spark, folder)

    def _files_with_removed_keys(self, table: str) -> list[str]:
        """List the files containing a deleted key. One match forces a rewrite, so later key sets skip matched files."""
        affected_files: list[str] = []
        for keys_df in self._edits[table].removed:
            stored_df = self._stored(table).withColumn(
                "_file", col("_metadata.file_name")
            )
            if len(affected_files) == len(stored_df.inputFiles()):
                break
            matched_df = self._join(
                table,
                stored_df.filter(~col("_file").isin(affected_files)),
                keys_df,
                "left_semi",
            )
            affected_files += [
                name for (name,) in matched_df.select("_file").distinct().collect()
            ]
        return affected_files

    def _write_table(self, table: str) -> None:
        edit = self._edits[table]
        if not edit.keeps_stored:
            folder = self.new_folder(table)
            if table in schemas.BUCKET_COLUMNS:
                self._tables[table] = self._bucket_count
            self._write_files(table, list(edit.added), folder, even_if_empty=True)
            return

        dfs = list(edit.added)
        staging_dir = f"{self._pending}/_new/{table}"
        if affected_files := self._files_with_removed_keys(table):
            affected_df = self._stored(table).filter(
                col("_metadata.file_name").isin(affected_files)
            )
            dfs.append(self._without_removed(table, affected_df))
        new_files = dfs and self._write_files(
            table, dfs, self._base.path(staging_dir), even_if_empty=bool(affected_files)
        )
        self._moves[table] = [
            (f"{table}/{name}", f"{self._pending}/{table}/{name}")
            for name in affected_files
        ]
        self._moves[table] += [
            (f"{staging_dir}/{name}", f"{table}/{name}") for name in new_files
        ]

    def write(self) -> None:
        """Stage the changed tables concurrently, without committing. Their inputs can then be released."""
        changed_tables = [
            table for table, edit in self._edits.items() if edit.added or edit.removed
        ]
        run_concurrently(
            self.spark,
            [
                partial(self._write_table, name)
                for name in changed_tables
                if name not in self._moves
            ],
        )

    def commit(self) -> Version:
        """Stage any remaining changes, write the commit file and move the files into place."""
        self.write()
        root = self._base.root
        version_number = self._base.number + 1
        if self.database:
            for table in schemas.TABLE_SCHEMAS:
                session_catalog.get_registered_layout(
                    self.spark, qualify_sql_name(self.database, table)
                )
        drop_moves = [
            self._retirement(table)
            for table in self._previous.tables
            if table not in self._tables
        ]
        moves = [
            move
            for table_moves in (*drop_moves, *self._moves.values())
            for move in table_moves
        ]
        state = {
            "tables": self._tables,
            "marks": self.marks,
            "expected_trials": self._expected_trials,
            "database": self.database,
        }
        manifest = {
            **state,
            "moves": [*moves, (self._pending, f"_earlier/{version_number:010d}")],
        }
        files.make_folder(self.spark, self._base.path(self._pending))
        try:
            files.create_file(
                self.spark,
                _commit_path(root, version_number),
                json.dumps(manifest, indent=2, sort_keys=True),
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"version {version_number} of {root} already exists"
            ) from error
        return _finalize_commit(
            Version(self.spark, root, version_number, **state), manifest["moves"]
        )


def _finalize_commit(version: Version, moves: list[tuple[str, str]]) -> Version:
    """Apply a commit's file moves. The last one marks the commit as complete, so it runs after the catalog update."""
    files.move_each_once(version.spark, version.root, moves[:-1])
    if version.database:
        version.register(version.database)
    files.move_each_once(version.spark, version.root, moves[-1:])
    return version


@dataclass(frozen=True)
class Store:
    """A versioned output directory, created by its first commit. Only one job should write to it at a time.

    `buckets` is the bucket count for tables that are written in full. By default the previous count is reused and
    grows with the number of trials. A bucket is never split across tasks, so use 0 to disable bucketing if the
    links are heavily skewed toward one trial.
    """

    spark: SparkSession
    root: str
    buckets: int | None = None

    def _last_commit(self) -> tuple[Version, list[tuple[str, str]]]:
        """Return the latest version, along with its file moves if the commit is incomplete."""
        # Commit numbers are contiguous, so an exponential search finds the latest without listing the whole log.
        version_number, step = 0, 1
        while step:
            if files.exists(self.spark, _commit_path(self.root, version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if not version_number:
            return Version(self.spark, self.root), []
        manifest = json.loads(
            files.read_text(self.spark, _commit_path(self.root, version_number))
        )
        moves = manifest.pop("moves")
        pending_dir, _ = moves[-1]
        is_incomplete = files.exists(self.spark, f"{self.root}/{pending_dir}")
        return Version(self.spark, self.root, version_number, **manifest), (
            moves if is_incomplete else []
        )

    def current(self) -> Version:
        """Return the latest version for reading, or an empty version 0 if none exists. Raise if it is incomplete."""
        version, moves = self._last_commit()
        if moves:
            raise UnfinishedCommitError(
                f"{self.root} is being changed; wait, or rerun the job that stopped"
            )
        return version

    def recover(self) -> Version:
        """Return the latest version for writing, first completing any interrupted file moves."""
        version, moves = self._last_commit()
        return _finalize_commit(version, moves) if moves else version

    def draft(self, *, empty: bool = False) -> Draft:
        """Start the next version from the current tables and progress markers, or from scratch if `empty` is set."""
        return Draft(self.recover(), empty=empty, bucket_count=self.buckets)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders, excluding those of jobs that may still be running."""
        latest_number = self.current().number
        return [
            f"{self.root}/{subdir}/{name}"
            for subdir in ("_earlier", "_pending")
            for name in files.list_names(self.spark, f"{self.root}/{subdir}")
            if (version_prefix := name.partition("-")[0]).isdigit()
            and int(version_prefix) <= latest_number
        ]


def publish_table(df: DataFrame, root: str, table: str) -> DataFrame:
    """Overwrite `<root>/<table>` with `df` and return a DataFrame that reads the written rows.

    The six registry tables store only their declared columns. For these, the full rows, including the columns that
    describe what changed, are written to `<table>_changes` in the same commit.
    """
    draft = Store(df.sparkSession, root).draft()
    if draft.marks and draft.holds(table):
        raise ValueError(
            f"{table} in {root} belongs to a job that keeps its progress there; choose another folder"
        )
    if table not in schemas.TABLE_SCHEMAS:
        draft.replace(table, df)
        return draft.commit().read(table, df.schema)
    with scratch_scope(draft.spark):
        materialized_df = materialize(df)
        draft.replace(table, materialized_df)
        draft.replace(f"{table}_changes", materialized_df)
        return draft.commit().read(f"{table}_changes", df.schema)
