"""Check that corpus queries with a SQL definition return the same results as running that SQL in DuckDB."""

import duckdb
import pytest

from tests.builders import collect_sorted, sort_rows
from trialmart.llm import queries


@pytest.mark.parametrize(
    "query", [queries.filter_interactions, queries.infilling_examples]
)
def test_query_matches_sql_definition(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(queries.sql_definition(query))
        assert result_df.columns == expected.columns
        assert collect_sorted(result_df) == sort_rows(expected.fetchall())
