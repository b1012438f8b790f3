"""Check primary key, uniqueness and foreign key constraints, which file-based tables do not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
)

from trialmart.functions.ratios import total
from trialmart.operators.rows import union_all
from trialmart.schemas import ENTITIES, PRIMARY_KEYS, Entity
from trialmart.sources.tables import Tables


class IntegrityError(RuntimeError):
    """Raised when the tables violate a key constraint or referential integrity."""


def _build_violation_struct(table: str, rule: str, violations: Column) -> Column:
    return struct(
        lit(table).alias("table_name"),
        lit(rule).alias("rule"),
        violations.alias("violations"),
    )


def _audit_uniqueness(
    tables: Tables, table: str, rule: str, columns: tuple[str, ...]
) -> DataFrame:
    violation_count = count("*") - count_distinct(*columns)
    return (
        tables[table]
        .agg(_build_violation_struct(table, rule, violation_count).alias("finding"))
        .select("finding.*")
    )


def _audit_key(tables: Tables, entity: Entity) -> DataFrame:
    """Audit a parent table's primary key and all foreign keys to it by counting each key value per table.

    This avoids a join, and partial aggregation reduces skew from hot keys before the shuffle.
    """
    table_names = (entity.table, *entity.children)
    key_occurrences = union_all(
        tables[table].select(entity.key, lit(table).alias("source"))
        for table in table_names
    )
    counts = key_occurrences.groupBy(entity.key).agg(
        *(count_if(col("source") == table).alias(table) for table in table_names)
    )

    has_key = col(entity.key).isNotNull()
    parent_count = col(entity.table)
    findings = [
        _build_violation_struct(
            entity.table,
            "primary_key",
            total(parent_count) - count_if(has_key & (parent_count > 0)),
        ),
        *(
            _build_violation_struct(
                child,
                f"{entity.kind}_exists",
                total(when(has_key & (parent_count == 0), col(child))),
            )
            for child in entity.children
        ),
    ]
    return counts.agg(array(*findings).alias("findings")).select(inline("findings"))


def audit(tables: Tables) -> DataFrame:
    """Return one row per table and rule with its number of `violations`.

    For `primary_key` and `unique_name`, this is the row count minus the number of distinct values without nulls.
    For `trial_exists`, `sponsor_exists` and `condition_exists`, it is the number of rows whose non-null
    foreign key matches no parent row.
    """
    parent_tables = {entity.table for entity in ENTITIES}
    checks = [_audit_key(tables, entity) for entity in ENTITIES]
    checks += [
        _audit_uniqueness(tables, table, "primary_key", key)
        for table, key in PRIMARY_KEYS.items()
        if table not in parent_tables
    ]
    checks += [
        _audit_uniqueness(tables, entity.table, "unique_name", (entity.name,))
        for entity in ENTITIES
        if entity.name != entity.key
    ]
    return union_all(checks)


def require_integrity(tables: Tables) -> None:
    """Raise an IntegrityError listing every violated rule if the audit finds any."""
    failed_checks = audit(tables).filter(col("violations") > 0).collect()
    if failed_checks:
        raise IntegrityError(
            ", ".join(
                f"{table}.{rule}: {violations}"
                for table, rule, violations in failed_checks
            )
        )


def require_valid_identifiers(tables: Tables) -> None:
    """Raise an IntegrityError on null keys, null names or duplicate ids, which cannot be repaired automatically."""
    name_columns = {entity.table: (entity.name,) for entity in ENTITIES}

    def count_invalid_rows(table: str) -> DataFrame:
        key_columns = PRIMARY_KEYS[table]
        valid_count = call_function("count", *key_columns, *name_columns.get(table, ()))
        if len(key_columns) == 1:
            valid_count = least(valid_count, count_distinct(*key_columns))
        return tables[table].agg(
            lit(table).alias("table_name"), (count("*") - valid_count).alias("faults")
        )

    if (
        invalid_tables := union_all(map(count_invalid_rows, tables))
        .filter("faults > 0")
        .collect()
    ):
        raise IntegrityError(
            "null or repeated keys in "
            + ", ".join(sorted(table for table, _ in invalid_tables))
        )
