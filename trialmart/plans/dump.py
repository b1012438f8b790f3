"""Export the six tables as files that a relational database can bulk load without constraint violations.

    <root>/dump/<table>/part-....csv    rows that satisfy the constraints
    <root>/dump/refused/                rejected rows, as Parquet: table_name, reason, row_json, copies
    <root>/dump/schema.sql              DDL for the six tables and their constraints, in load order

Files do not enforce unique keys, foreign keys or length limits, and a database would abort at the first violation.
No database connection is made.
"""

from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    struct,
    to_json,
    when,
)

from trialmart import schemas
from trialmart.concurrency import run_concurrently
from trialmart.functions.ratios import total
from trialmart.maintenance.integrity import require_valid_identifiers
from trialmart.operators.joins import lookup_join
from trialmart.operators.rows import union_all
from trialmart.sources import files
from trialmart.sources.csv_files import write_crlf_parts
from trialmart.sources.scratch import materialize, scratch_scope
from trialmart.sources.tables import Tables

WRITTEN = "written"
REJECTION_REASONS = ("repeat", "too_long", "orphan")

_UNIQUE_NAME_COLUMNS = {
    entity.table: entity.name
    for entity in schemas.ENTITIES
    if entity.name != entity.key
}


def _get_parent_entities(table: str) -> list[schemas.Entity]:
    return [entity for entity in schemas.ENTITIES if table in entity.children]


def _get_length_limits(table: str) -> dict[str, int]:
    limits = schemas.LINK_LENGTH_LIMITS | schemas.LENGTH_LIMITS.get(table, {})
    return {
        column: limits[column]
        for column in schemas.column_names(table)
        if column in limits
    }


def generate_schema_ddl() -> str:
    """Return standard SQL DDL for the six tables, with primary key, unique, foreign key and length constraints."""
    statements = []
    for table in schemas.TABLE_SCHEMAS:
        limits, lines = _get_length_limits(table), []
        for column, spark_type in schemas.get_column_types(table).items():
            sql_type = (
                f"VARCHAR({limits[column]})"
                if column in limits
                else spark_type.replace("STRING", "TEXT")
            )
            lines.append(
                f"{column} {sql_type}{' NOT NULL UNIQUE' if column == _UNIQUE_NAME_COLUMNS.get(table) else ''}"
            )
        lines.append(f"PRIMARY KEY ({', '.join(schemas.PRIMARY_KEYS[table])})")
        for parent in _get_parent_entities(table):
            lines.append(
                f"FOREIGN KEY ({parent.key}) REFERENCES {parent.table} ({parent.key}) ON DELETE CASCADE"
            )
        statements.append(
            f"CREATE TABLE {table} (\n    " + ",\n    ".join(lines) + "\n);\n"
        )
    return "\n".join(statements)


def _flag_duplicates(df: DataFrame, table: str) -> DataFrame:
    """Add `is_repeat` and the number of `copies` each row represents. A link's extra copies collapse into one row."""
    primary_key = schemas.PRIMARY_KEYS[table]
    if len(primary_key) > 1:
        stack_expr = "stack(2, false, 1L, true, count - 1) AS (is_repeat, copies)"
        return (
            materialize(df.groupBy(*primary_key).count())
            .selectExpr(*primary_key, stack_expr)
            .filter("copies > 0")
        )
    if name_column := _UNIQUE_NAME_COLUMNS.get(table):
        name_counts = df.groupBy(name_column).agg(
            F.min(*primary_key).alias("first_id"), count("*").alias("holders")
        )
        df = lookup_join(
            df, materialize(name_counts.filter("holders > 1")), [name_column], "left"
        )
    is_duplicate = col(*primary_key) > col("first_id") if name_column else lit(False)
    return df.withColumns({"is_repeat": is_duplicate, "copies": lit(1).cast("long")})


def _validate_table(
    tables: Tables, table: str, judged_parents: dict[str, DataFrame]
) -> DataFrame:
    """Return a table's rows with their `copies` count and the first `outcome` that applies."""
    df, is_orphan = _flag_duplicates(tables[table], table), lit(False)
    for parent in _get_parent_entities(table):
        valid_parents = judged_parents[parent.table].filter(col("outcome") == WRITTEN)
        # Missing keys are usually few. Materializing them tells Spark their size, so it avoids shuffling child rows.
        missing_keys = materialize(
            df.select(parent.key)
            .dropna()
            .distinct()
            .join(valid_parents, parent.key, "left_anti")
        )
        df = lookup_join(
            df,
            missing_keys.withColumn(f"lacks_{parent.kind}", lit(True)),
            [parent.key],
            "left",
        )
        is_orphan |= col(f"lacks_{parent.kind}")
    is_too_long = reduce(
        or_,
        (length(column) > limit for column, limit in _get_length_limits(table).items()),
    )
    violations = (
        when(condition, reason)
        for reason, condition in zip(
            REJECTION_REASONS, (col("is_repeat"), is_too_long, is_orphan)
        )
    )
    return df.select(
        *schemas.column_names(table),
        "copies",
        coalesce(*violations, lit(WRITTEN)).alias("outcome"),
    )


def validate_tables(spark: SparkSession, tables: Tables) -> dict[str, DataFrame]:
    """Return each table's rows with an `outcome` and the number of identical rows that share it (`copies`).

    The first matching outcome applies: `repeat` for a duplicate link or a name already used by a lower id, `too_long`
    if a value exceeds its limit, `orphan` if a non-null foreign key matches no written parent, otherwise `written`.
    """
    validated = {}
    for has_parents in (False, True):
        names = [
            table
            for table in tables
            if bool(_get_parent_entities(table)) == has_parents
        ]
        validated |= zip(
            names,
            run_concurrently(
                spark,
                [partial(_validate_table, tables, table, validated) for table in names],
            ),
        )
    return validated


def _select_rejected_rows(table: str, validated_df: DataFrame) -> DataFrame:
    row_json = to_json(
        struct(*schemas.column_names(table)), {"ignoreNullFields": "false"}
    )
    return validated_df.filter(col("outcome") != WRITTEN).select(
        lit(table).alias("table_name"),
        col("outcome").alias("reason"),
        row_json.alias("row_json"),
        "copies",
    )


def dump_tables(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Write `<root>/dump`, atomically replacing any previous dump.

    Records end in CRLF, null is an empty field and an empty string is `""`. Returns the `row_count` per `table_name`
    and `outcome`, and for written rows the `byte_count` of their files excluding headers.
    """
    require_valid_identifiers(tables)
    with files.new_edition(spark, root, "dump") as folder, scratch_scope(spark):
        validated = validate_tables(spark, tables)

        def write_table(table: str) -> tuple:
            valid_df = (
                validated[table]
                .filter(col("outcome") == WRITTEN)
                .select(*schemas.column_names(table))
            )
            return (
                table,
                WRITTEN,
                *write_crlf_parts(valid_df, f"{folder}/{table}", quote_empty_text=True),
            )

        rejected_df = union_all(
            _select_rejected_rows(table, df) for table, df in validated.items()
        )
        jobs = [
            partial(rejected_df.write.parquet, f"{folder}/refused"),
            *(partial(write_table, name) for name in validated),
        ]
        _, *write_stats = run_concurrently(spark, jobs)
        files.create_file(spark, f"{folder}/schema.sql", generate_schema_ddl())

    zero_counts = [
        (table, reason, 0, None) for table in tables for reason in REJECTION_REASONS
    ]
    columns = ["table_name", "outcome", "row_count", "byte_count"]
    base_stats = spark.createDataFrame(
        pa.table(list(map(list, zip(*write_stats, *zero_counts))), names=columns)
    )
    quarantine = spark.read.schema(rejected_df.schema).parquet(f"{root}/dump/refused")
    return (
        union_all(
            [
                base_stats,
                quarantine.selectExpr(
                    "table_name", "reason AS outcome", "copies AS row_count"
                ),
            ]
        )
        .groupBy("table_name", "outcome")
        .agg(
            total("row_count").alias("row_count"),
            F.sum("byte_count").alias("byte_count"),
        )
    )
