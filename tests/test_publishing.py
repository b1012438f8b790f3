"""Tests for consuming the six published tables by catalog name, by path, and as a database dump."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.builders import (
    list_data_files,
    make_df,
    get_physical_plan,
    records,
    collect_sorted,
    sort_rows,
    study,
    tables,
)
from tests.messy_registry import EDGE_CASE_STRINGS
from trialmart import schemas
from trialmart.cli import main
from trialmart.maintenance.integrity import IntegrityError
from trialmart.plans import dump, queries, upkeep
from trialmart.sources.store import Store, publish_table
from trialmart.sources.tables import Tables

JOIN_COUNT_SQL = (
    "SELECT count(*) FROM {0}.trials JOIN {0}.trial_sponsors USING (nct_id)"
)


@pytest.fixture
def database(tmp_path):
    return tmp_path.name.lower()


def test_catalog_tables_reflect_commits_and_rebucketing(
    spark, example, tmp_path, database
):
    root = str(tmp_path / "it's a %20 store")
    upkeep.import_tables(Tables.of(example), Store(spark, root, buckets=2), database)
    assert collect_sorted(spark.sql(JOIN_COUNT_SQL.format(database))) == [(10,)]

    upkeep.apply_removals(
        make_df(spark, "removals", [(1, None, "trial", "NCT01")]), Store(spark, root)
    )
    assert collect_sorted(spark.sql(JOIN_COUNT_SQL.format(database))) == [(6,)]

    assert (
        upkeep.import_tables(Tables.of(example), Store(spark, root, buckets=5)).tables[
            "trials"
        ]
        == 5
    )
    assert collect_sorted(spark.sql(JOIN_COUNT_SQL.format(database))) == [(10,)]
    assert spark.sql("SHOW TABLES LIKE 'trialmart_*'").isEmpty()


@pytest.mark.usefixtures("like_a_cluster")
def test_bucket_count_scales_with_trial_count(
    spark, example, tmp_path, database, monkeypatch
):
    monkeypatch.setattr("trialmart.sources.store.TRIALS_PER_BUCKET", 3)
    store = Store(spark, str(tmp_path))
    versions = [upkeep.import_tables(Tables.of(example), store, database)]
    for nct_id in "AB":
        versions.append(
            upkeep.merge_delivery(
                records(spark, study(nct_id, lead=("Acme Inc", nct_id))), store
            )
        )

    assert [set(version.tables.values()) for version in versions] == [
        {0, 2},
        {0, 4},
        {0, 4},
    ]
    assert collect_sorted(spark.sql(JOIN_COUNT_SQL.format(database))) == [(12,)]
    assert collect_sorted(
        spark.table(f"{database}.sponsors").filter("sponsor_name = 'Acme Inc'")
    ) == [(1, "Acme Inc", "B")]


def test_tables_stay_unbucketed_if_size_is_unknown_or_bucketing_is_disabled(
    spark, example, tmp_path
):
    unknown_size_root = str(tmp_path / "unknown")
    unbucketed_root = str(tmp_path / "chosen")
    publish_table(Tables.of(example).trials, unknown_size_root, "trials")
    upkeep.import_tables(Tables.of(example), Store(spark, unbucketed_root, buckets=0))
    upkeep.merge_delivery(records(spark, study("A")), Store(spark, unbucketed_root))
    assert {
        count
        for root in (unknown_size_root, unbucketed_root)
        for count in upkeep.compact(Store(spark, root)).tables.values()
    } == {0}


def test_printed_ddl_registers_tables_in_another_session(
    spark, example_store, database, capsys
):
    files_before = list_data_files(example_store.current())
    assert main(["register", example_store.root, "--database", database]) == 0

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for statement in (
        capsys.readouterr().out.replace(f"`{database}`", "elsewhere").split(";")[:-1]
    ):
        other_session.sql(statement)
    joined_df = other_session.sql(
        "SELECT * FROM elsewhere.trials JOIN elsewhere.trial_conditions USING (nct_id)"
    )
    assert "Exchange" not in get_physical_plan(joined_df) and joined_df.count() == 6
    assert list_data_files(example_store.current()) == files_before


def test_empty_tables_preserve_schema(spark, store, database):
    upkeep.import_tables(tables(spark), store, database)
    for name, ddl in schemas.TABLE_SCHEMAS.items():
        for df in (
            spark.table(f"{database}.{name}"),
            spark.read.parquet(f"{store.root}/{name}"),
        ):
            assert df.schema == StructType.fromDDL(ddl) and df.distinct().isEmpty()


def test_profile_scans_table_once_unless_catalog_and_path_files_differ(
    spark, store, database, action_plans
):
    stored = tables(
        spark, trials=[("A",), ("A",), ("",), (None,)], locations=[(1, "A")]
    )
    version = upkeep.import_tables(stored, store, database)

    def profile_nct_ids():
        profile_df = queries._profile_published_tables(version, 1).filter(
            "column_name = 'nct_id'"
        )
        scan_count = action_plans[-1].count("FileScan")
        return scan_count, {
            (row.table_name, row.access): (row.row_count, row.null_count)
            for row in profile_df.collect()
        }

    counts = {
        "trials": (4, 1),
        "locations": (1, 0),
        "trial_sponsors": (0, 0),
        "trial_conditions": (0, 0),
    }
    expected = {
        (table, access): counts[table]
        for table in counts
        for access in ("name", "path")
    }
    assert profile_nct_ids() == (6, expected)

    make_df(spark, "locations", [(2, None)]).write.parquet(
        f"{version.path('locations')}/stray"
    )
    assert profile_nct_ids() == (7, expected | {("locations", "path"): (2, 1)})


def test_import_does_not_overwrite_unrelated_catalog_table(spark, store, database):
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(3).write.saveAsTable(f"{database}.sponsors")
    with pytest.raises(FileExistsError, match="choose another database"):
        upkeep.import_tables(tables(spark), store, database)
    assert (
        spark.table(f"{database}.sponsors").count() == 3 and not store.current().number
    )


def decode(folder):
    """Parse a dumped table's CSV files as a database would: only an unquoted field can be null."""
    records = []
    for file in sorted(Path(folder).iterdir()):
        parsed_rows = [[]]
        text = file.read_bytes().decode()
        fields = re.findall(r'("(?:[^"]|"")*"|[^",\r\n]*)(,|\r\n)', text)
        assert file.suffix == ".csv" and "".join(map("".join, fields)) == text
        for field, delimiter in fields:
            parsed_rows[-1].append(
                field[1:-1].replace('""', '"')
                if field.startswith('"')
                else field or None
            )
            parsed_rows += [[]] * (delimiter != ",")
        assert parsed_rows[0] == schemas.column_names(Path(folder).name)
        records += parsed_rows[1:-1]
    return sort_rows(records)


@pytest.mark.usefixtures("like_a_cluster")
def test_dump_round_trips_valid_rows_and_rejects_constraint_violations(spark, tmp_path):
    text_rows = [
        (f"T{number}", text, *[None] * 12)
        for number, text in enumerate([*EDGE_CASE_STRINGS, "\x00", "﻿mark", "a\r\n"])
    ]
    typed_row = ("👍" * 20, *[None] * 5, -7, date(1, 2, 3), *[None] * 3, False)
    stored = tables(
        spark,
        trials=[*text_rows, typed_row, ("long", None, None, "x" * 51)],
        sponsors=[
            (5, "Acme", "NIH"),
            (3, "Acme", None),
            (4, "acme", ""),
            (1, "Big", "x" * 51),
            (2, "Big", None),
        ],
        locations=[(1, None), (2, "T1"), (3, "long"), (4, "t1"), (5, "x" * 21)],
        trial_sponsors=[("T1", 3, "LEAD")] * 3
        + [("T1", 5, "LEAD")] * 2
        + [("T1", 9, "x" * 21), ("T1", 4, "")],
        trial_conditions=[("T1", 1)],
    )

    outcomes_df = dump.dump_tables(
        spark, Tables(lambda name: stored[name].repartition(3)), str(tmp_path)
    )

    folder = tmp_path / "dump"
    serialized_row = (
        "👍" * 20,
        *[None] * 5,
        "-7",
        "0001-02-03",
        *[None] * 3,
        "false",
        None,
        None,
    )
    assert {name: decode(folder / name) for name in stored} == {
        "trials": sort_rows([*text_rows, serialized_row]),
        "sponsors": [("3", "Acme", None), ("4", "acme", "")],
        "conditions": [],
        "locations": [("1", *[None] * 6), ("2", "T1", *[None] * 5)],
        "trial_sponsors": [("T1", "3", "LEAD"), ("T1", "4", "")],
        "trial_conditions": [],
    }
    assert [
        row[:3]
        for row in collect_sorted(
            outcomes_df.filter("outcome != 'written' AND row_count > 0")
        )
    ] == [
        ("locations", "orphan", 2),
        ("locations", "too_long", 1),
        ("sponsors", "repeat", 2),
        ("sponsors", "too_long", 1),
        ("trial_conditions", "orphan", 1),
        ("trial_sponsors", "orphan", 1),
        ("trial_sponsors", "repeat", 3),
        ("trial_sponsors", "too_long", 1),
        ("trials", "too_long", 1),
    ]
    rejected_df = spark.read.parquet(str(folder / "refused")).filter(
        "table_name = 'sponsors' AND reason = 'repeat'"
    )
    assert collect_sorted(rejected_df.select("row_json"))[0] == (
        '{"sponsor_id":2,"sponsor_name":"Big","sponsor_class":null}',
    )
    assert (folder / "schema.sql").read_text() == dump.generate_schema_ddl()

    dump.dump_tables(spark, tables(spark, conditions=[(1, " ")]), str(tmp_path))
    assert [record for name in stored for record in decode(folder / name)] == [
        ("1", " ")
    ]


def test_schema_ddl_declares_constraints_in_dependency_order():
    statements = dump.generate_schema_ddl().split("\n\n")
    assert [statement.split()[2] for statement in statements] == list(
        schemas.TABLE_SCHEMAS
    )
    assert "sponsor_name VARCHAR(500) NOT NULL UNIQUE" in statements[1]
    assert statements[-1].splitlines()[1:-1] == [
        "    nct_id VARCHAR(20),",
        "    condition_id BIGINT,",
        "    PRIMARY KEY (nct_id, condition_id),",
        "    FOREIGN KEY (nct_id) REFERENCES trials (nct_id) ON DELETE CASCADE,",
        "    FOREIGN KEY (condition_id) REFERENCES conditions (condition_id) ON DELETE CASCADE",
    ]


def test_dump_fails_on_duplicate_or_null_keys(spark, tmp_path):
    invalid_tables = tables(
        spark,
        locations=[(1,), (1,)],
        sponsors=[(1, None)],
        trial_conditions=[("A", None)],
    )
    with pytest.raises(IntegrityError, match="locations, sponsors, trial_conditions"):
        dump.dump_tables(spark, invalid_tables, str(tmp_path))
