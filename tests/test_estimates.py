"""Compare sketch-based estimates with exact results from DuckDB."""

import random
from collections import Counter
from datetime import date

import pytest

from tests.builders import arrow_rows, records, run_duckdb_sql, study, write_data_folder
from trialmart.analytics import queries
from trialmart.ingest.profiling import estimate_frequent_conditions


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a dataset with a few groups whose cardinality is high enough to force the sketches to approximate."""
    rng = random.Random(1)
    trials = [
        {
            "nct_id": f"T{n}",
            "start_date": date(2020 + n % 2, 1, 1),
            "enrollment_count": int(rng.lognormvariate(8, 2)),
        }
        for n in range(40_000)
    ]
    sites = [
        (
            n,
            f"T{n % 40_000}",
            f"F{rng.randrange(30_000)}",
            None,
            None,
            rng.choice("AAB"),
        )
        for n in range(80_000)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("crowded"), trials=trials, locations=sites
    )


@pytest.fixture(params=["messy_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_country_reach_is_within_five_percent(spark, data_dir):
    exact = run_duckdb_sql(
        data_dir,
        """
        SELECT ['country_year', 'country', 'year'][grouping(country, start_year) + 1], country, start_year,
               count(*), count(DISTINCT nct_id), count(DISTINCT facility_name)
        FROM locations JOIN (SELECT nct_id, year(start_date) AS start_year FROM trials) USING (nct_id)
        WHERE country IS NOT NULL AND start_year >= 2010
        GROUP BY GROUPING SETS ((country, start_year), (country), (start_year))
        """,
    )
    estimated = queries.approx_country_reach(spark, data_dir).collect()
    expected = {row[:4]: pytest.approx(row[4:], rel=0.05) for row in arrow_rows(exact)}
    assert {row[:4]: row[4:] for row in estimated} == expected


def test_approx_quantiles_are_input_values_within_rank_error(spark, data_dir):
    exact = run_duckdb_sql(
        data_dir,
        """
        SELECT phase, year(start_date), list(enrollment_count ORDER BY enrollment_count)
        FROM trials WHERE year(start_date) >= 2010 AND enrollment_count >= 1 GROUP BY ALL
        """,
    )
    groups = {(phase, year): values for phase, year, values in arrow_rows(exact)}
    estimated = queries.approx_enrollment_quantiles(spark, data_dir).collect()

    assert {row[:2]: row.trial_count for row in estimated} == {
        key: len(values) for key, values in groups.items()
    }
    for phase, year, count, *estimates in estimated:
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(groups[phase, year], 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


@pytest.mark.usefixtures("like_a_cluster")
def test_frequent_conditions_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    true_counts = Counter({"hot": 33_000, " ": 500, "just too rare": 399})
    mentions = [
        *true_counts.elements(),
        *(f"rare {n}" for n in range(100_000 - true_counts.total())),
        *["", None] * 2000,
    ]
    random.Random(2).shuffle(mentions)
    studies_df = records(
        spark,
        *(
            study(conditions=mentions[offset : offset + 500])
            for offset in range(0, len(mentions), 500)
        ),
    )

    estimated = {
        row.condition_name: row[1:]
        for row in estimate_frequent_conditions(studies_df.repartition(3)).collect()
    }
    assert estimated == {
        name: (pytest.approx(true_counts[name], abs=100), 100_000)
        for name in ("hot", " ")
    }
