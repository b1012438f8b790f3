"""Test data builders and helpers. All studies, sponsors and sites in the tests are synthetic."""

import json
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialmart import schemas
from trialmart.sources.tables import Tables

SCHEMAS = schemas.TABLE_SCHEMAS | schemas.DELIVERY_SCHEMAS


def study(
    nct_id=None,
    *,
    title=None,
    status=None,
    start=None,
    end=None,
    phases=None,
    enrollment=None,
    interventions=None,
    lead=None,
    collaborators=None,
    conditions=None,
    sites=None,
    **top_level,
):
    """Build a nested study record. Sponsors are `(name, class)` tuples and interventions are `(type, name)` tuples."""

    def to_dict(keys, values):
        return values and dict(zip(keys, values, strict=True))

    return {
        "protocolSection": {
            "identificationModule": {"nctId": nct_id, "briefTitle": title},
            "statusModule": {
                "overallStatus": status,
                "startDateStruct": {"date": start},
                "completionDateStruct": {"date": end},
            },
            "designModule": {"phases": phases, "enrollmentInfo": {"count": enrollment}},
            "armsInterventionsModule": {
                "interventions": interventions
                and [to_dict(("type", "name"), entry) for entry in interventions]
            },
            "sponsorCollaboratorsModule": {
                "leadSponsor": to_dict(("name", "class"), lead),
                "collaborators": collaborators
                and [to_dict(("name", "class"), entry) for entry in collaborators],
            },
            "conditionsModule": {"conditions": conditions},
            "contactsLocationsModule": {"locations": sites},
        },
        **top_level,
    }


def make_arrow_table(ddl, rows):
    """Build an Arrow table from dicts or from tuples of the leading columns. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_df(spark, schema, rows):
    """Build a DataFrame. `schema` is either a table name or a DDL string."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def records(spark, *studies):
    return make_df(
        spark,
        "studies",
        [{"record_id": 10 * n, "study": entry} for n, entry in enumerate(studies, 1)],
    )


def tables(spark, **rows):
    return Tables(lambda name: make_df(spark, name, rows.get(name, [])))


def write_data_folder(folder, **rows):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, rows.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def write_page_folder(folder, pages):
    """Write one file per entry of `pages`, which maps file names to lists of studies or raw text."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, content in pages.items():
        text = content if isinstance(content, str) else json.dumps(content, indent=2)
        (Path(folder) / name).write_text(text, encoding="utf-8")
    return str(folder)


def collect_ordered(df):
    return [tuple(row) for row in df.collect()]


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted(df):
    """Collect the rows as sorted tuples, with nulls last."""
    return sort_rows(df.collect())


def run_duckdb_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def arrow_rows(table):
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def read_parquet_with_arrow(folder):
    """Recursively read all Parquet files in a folder, including hidden ones, without using Spark or this library."""
    return pa.concat_tables(
        map(pq.read_table, Path(folder).rglob("*.parquet")), promote_options="default"
    )


def list_data_files(version):
    return {
        name: {file.name for file in Path(version.path(name)).glob("*.parquet")}
        for name in version.tables
    }
