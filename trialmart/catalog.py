"""Discover the built-in queries and their equivalent DuckDB SQL definitions."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "ingest",
    "maintenance",
    "reports",
    "analytics",
    "network",
    "models",
    "streaming",
)

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def queries(area: str | None = None) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries of one area, or all areas, keyed by name. Each takes a SparkSession and a data directory."""
    modules = [
        import_module(f"trialmart.{name}.queries")
        for name in ([area] if area else AREAS)
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_sql_definition(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of a query, or None if it has none.

    Statements are stored in each area's `sql` directory and read from views named after the tables. A line
    `-- needs: a, b as c` declares dependencies on other statements, which are prepended as CTEs.
    """
    candidate_paths = (
        resources.files("trialmart") / area / "sql" / f"{name}.sql" for area in AREAS
    )
    sql = next(
        (
            path.read_text(encoding="utf-8")
            for path in candidate_paths
            if path.is_file()
        ),
        None,
    )
    dependencies = [
        dep.split(" as ")
        for line in _DEPENDENCY_PATTERN.findall(sql or "")
        for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dep[-1]} AS (\n{get_sql_definition(dep[0])})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
