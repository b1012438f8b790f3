"""Test analytics queries over the six tables against hand-computed results, using a synthetic registry."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted, tables, write_data_folder
from trialmart.analytics import names, queries, sponsors, timelines, trials
from trialmart.network.queries import sponsor_partnerships

LEAD, JOINS = "LEAD", "COLLABORATOR"


def trial(nct_id, status=None, phase=None, start=None, end=None, **extra_columns):
    dates = {
        "start_date": start and date.fromisoformat(start),
        "completion_date": end and date.fromisoformat(end),
    }
    return {
        "nct_id": nct_id,
        "overall_status": status,
        "phase": phase,
        **dates,
        **extra_columns,
    }


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("by_hand"),
        trials=[
            trial(
                "A",
                "COMPLETED",
                "P2",
                "2010-01-01",
                "2010-03-01",
                enrollment_count=10_000,
                has_results=True,
            ),
            trial(
                "B",
                "RECRUITING",
                None,
                "2010-03-01",
                "2010-04-15",
                enrollment_count=10_001,
            ),
            trial(
                "C",
                "COMPLETED",
                "P2",
                "2025-06-01",
                primary_completion_date=date(2010, 1, 1),
                enrollment_count=1,
            ),
            trial("old", "TERMINATED", "", "2009-12-31", "2010-02-28"),
            trial("undated"),
        ],
        sponsors=[
            (1, "One", "NIH"),
            (2, "Two", "NIH"),
            (3, "Three", None),
            (4, "Idle", "FED"),
        ],
        conditions=[(1, "b"), (2, "B")],
        trial_sponsors=[
            *[
                ("A", 1, LEAD),
                ("A", 1, LEAD),
                ("A", 2, LEAD),
                ("A", 1, JOINS),
                ("A", 3, JOINS),
                ("A", 99, JOINS),
            ],
            *[
                ("B", 3, LEAD),
                ("B", 2, JOINS),
                ("C", 1, LEAD),
                ("old", 4, LEAD),
                ("gone", 4, LEAD),
            ],
            ("undated", 99, LEAD),
        ],
        trial_conditions=[
            ("A", 1),
            ("A", 2),
            ("A", 99),
            ("B", 1),
            ("C", 1),
            ("old", 1),
            ("undated", 99),
        ],
        locations=[
            *[
                (1, "A", "F", "Lyon", "x", "FR"),
                (2, "A", "F", "Lyon", "y", "FR"),
                (3, "A", "F", None, None, ""),
            ],
            *[
                (4, "B", "F", "Lyon", None, "FR"),
                (5, "B", "F", None, None, "FR"),
                (6, "B", "F", "Pau", None, "FR"),
            ],
            *[(7, "old", "G", None, None, "FR"), (8, "C")],
        ],
    )
    return lambda query, predicate="true": collect_sorted(
        query(spark, data_dir).filter(predicate)
    )


def test_wide_extract_avoids_join_fan_out(run):
    assert run(queries.trial_wide_extract, "nct_id IN ('A', 'undated')") == [
        ("A", "COMPLETED", "P2", date(2010, 1, 1), "One", "NIH", 2, "B|b", 3, 2),
        ("undated", None, None, None, None, None, 0, None, 0, 0),
    ]


def test_cube_counts_each_trial_once_unless_grouped_by_country(run):
    assert run(queries.overview_cube, "grain IN ('all', 'c', 'yp')") == [
        ("all", None, None, None, 3, 2, 0),
        ("c", None, None, "", 1, 1, 0),
        ("c", None, None, "FR", 2, 1, 0),
        ("c", None, None, None, 1, 1, 0),
        ("yp", 2010, "P2", None, 1, 1, 0),
        ("yp", 2010, None, None, 1, 0, 0),
        ("yp", 2025, "P2", None, 1, 1, 0),
    ]


def test_coverage_has_no_date_filter_and_ignores_orphaned_links(run):
    assert run(queries.coverage_by_year) == [
        (2009, 1, 1, 0, 1, 1, 1, 1),
        (2010, 2, 1, 2, 2, 2, 2, 2),
        (2025, 1, 1, 1, 0, 1, 1, 1),
        (None, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_sponsor_portfolio_counts_each_led_trial_once(run):
    start_a = date(2010, 1, 1)
    start_b = date(2010, 3, 1)
    start_c = date(2025, 6, 1)
    assert run(queries.sponsor_portfolio) == [
        (1, "One", 2, 1, 10_001, start_a, start_c, 2, 2),
        (2, "Two", 1, 1, 10_000, start_a, start_a, 2, 2),
        (3, "Three", 1, 1, 0, start_b, start_b, 1, 1),
        (4, "Idle", 0, 0, 0, None, None, 0, 0),
    ]


def test_condition_leaders_break_ties_by_sponsor_id(run):
    assert run(queries.condition_leaders) == [
        (1, 1, 1, 2, 0.5, 0.375),
        (1, 2, 2, 1, 0.25, 0.375),
        (1, 3, 3, 1, 0.25, 0.375),
        (2, 1, 1, 1, 0.5, 0.5),
        (2, 2, 2, 1, 0.5, 0.5),
    ]


def test_results_reporting_counts_each_trial_once_per_sponsor_class(run):
    assert run(queries.results_reporting) == [("NIH", 2010, 2, 1, 50.0)]


def test_condition_growth_includes_years_without_trials(run):
    # The years deviate from their mean by up to 7.5, and the sum of squared deviations is 340.
    slope = round(-7.5 / 340, 4)
    assert run(queries.condition_growth) == [(1, 3, 2010, slope), (2, 1, 2010, slope)]


def test_running_trials_include_start_and_completion_months(run):
    monthly_rows = run(queries.running_trials_by_month, "country = 'FR'")
    assert [row[2:] for row in monthly_rows] == [
        (2, 1, 0),
        (2, 0, 1),
        (2, 1, 1),
        (1, 0, 1),
        *[(0, 0, 0)] * 188,
    ]


def test_competing_trials_include_single_day_overlap(run):
    assert run(queries.competing_trials) == [("B", 1, "FR", 1)]


def test_top_facilities_ignore_state_and_sort_null_city_last(run):
    expected = [
        ("FR", 1, "F", "Lyon", 2, 1),
        ("FR", 2, "F", "Pau", 1, 1),
        ("FR", 3, "F", None, 1, 1),
    ]
    assert run(queries.top_facilities) == expected


def test_partnerships_pair_leads_with_collaborators_excluding_self_pairs(run):
    completed_metrics = (1, date(2010, 1, 1), 1, 0, 100.0)
    running_row = (3, 2, 1, date(2010, 3, 1), 0, 0, None)
    assert run(sponsor_partnerships) == [
        (1, 3, *completed_metrics),
        (2, 1, *completed_metrics),
        (2, 3, *completed_metrics),
        running_row,
    ]


def test_censored_trials_are_at_risk_until_cutoff(spark):
    registry = tables(
        spark,
        trials=[
            trial("ends on day 1", "COMPLETED", None, "2025-12-01", "2025-12-02"),
            trial("censored on day 1", "RECRUITING", None, "2025-12-31"),
            trial("censored on day 2", "COMPLETED", None, "2025-12-30", "2026-01-01"),
            trial("ends on day 3", "TERMINATED", None, "2025-12-01", "2025-12-04"),
            trial("censored later", "ACTIVE_NOT_RECRUITING", None, "2020-01-01"),
            trial("no duration", "COMPLETED", None, "2020-01-01", "2020-01-01"),
            trial("not begun", "NOT_YET_RECRUITING", None, "2020-01-01"),
        ],
    )
    survival_df = timelines.estimate_survival_by_phase(registry).withColumn(
        "still_running", F.round("still_running", 9)
    )
    assert collect_sorted(survival_df) == [(None, 1, 5, 1, 0.8), (None, 3, 2, 1, 0.4)]


def test_successor_trial_starts_on_or_after_completion_date(spark):
    rows = [
        trial(
            "done",
            "COMPLETED",
            "PHASE2",
            end="2020-01-02",
            primary_intervention_name="x",
        )
    ]
    candidates = {
        "early": ("x", 1),
        "tie b": ("x", 2),
        "tie a": ("x", 2),
        "another drug": ("X", 2),
        "a later": ("x", 9),
    }
    for nct_id, (drug, day) in candidates.items():
        rows.append(
            trial(
                nct_id,
                None,
                "PHASE3",
                f"2020-01-0{day}",
                primary_intervention_name=drug,
            )
        )
    links = [(row["nct_id"], 1, LEAD) for row in rows] + [
        ("done", 2, LEAD),
        ("tie a", 2, JOINS),
    ]
    registry = tables(
        spark, trials=rows, sponsors=[(1, "One"), (2, "Two")], trial_sponsors=links
    )
    assert collect_sorted(sponsors.compute_phase_progression(registry)) == [
        ("done", 1, "tie a", 0),
        ("done", 2, None, None),
    ]


def test_stop_reason_bigrams_are_counted_once_per_trial(spark):
    reasons = [
        ("SUSPENDED", "No funds; NO\nfunds"),
        ("SUSPENDED", "no-funds"),
        ("WITHDRAWN", "x"),
        ("UNKNOWN", "a b"),
    ]
    rows = [
        trial(str(index), status, why_stopped=text)
        for index, (status, text) in enumerate(reasons)
    ]
    expected = [("SUSPENDED", 1, "no funds", 2), ("SUSPENDED", 2, "funds no", 1)]
    assert (
        collect_sorted(trials.find_top_stop_reason_bigrams(tables(spark, trials=rows)))
        == expected
    )


def test_similar_sponsor_names_are_within_one_edit_ignoring_legal_suffixes(spark):
    sponsor_names = ["Acme, Inc.", "AC ME co", "Acmé", "Acmes", "Amce", "Inc", "LLC"]
    pairs_df = names.find_similar_sponsor_names(
        tables(spark, sponsors=list(enumerate(sponsor_names)))
    )
    assert collect_sorted(pairs_df.drop("name_a", "name_b")) == [
        (0, 1, 0),
        (0, 2, 1),
        (0, 3, 1),
        (1, 2, 1),
        (1, 3, 1),
    ]


def test_similar_sponsor_names_handle_double_letters_nulls_and_duplicates(spark):
    sponsor_rows = [
        *enumerate(["Anna", "Ana", "Otto", "x", "y", "xy", None, ""]),
        (8, "Bell"),
        (8, "Bell"),
        (9, "Ball"),
    ]
    pairs_df = names.find_similar_sponsor_names(
        tables(spark, sponsors=[*sponsor_rows, (None, "Otte")])
    )
    expected = [(0, 1), (3, 4), (3, 5), (4, 5), (8, 9), (8, 9)]
    assert collect_sorted(pairs_df.select("sponsor_id_a", "sponsor_id_b")) == expected


@pytest.fixture
def spellings(spark):
    conditions = [
        "Lung Cancer",
        "cancer, lung (lung)",
        "LC",
        "liver-cyst",
        "XY",
        " LC",
        " ",
        "-",
    ]
    links = [
        ("A", 0),
        ("A", 1),
        ("B", 1),
        ("A", 2),
        ("B", 2),
        ("B", 3),
        ("gone", 2),
        ("gone", 3),
    ]
    return tables(
        spark,
        trials=[("A",), ("B",)],
        conditions=list(enumerate(conditions)),
        trial_conditions=links,
    )


def test_condition_variants_are_grouped_by_token_set(spellings):
    assert collect_sorted(
        names.group_condition_variants(spellings).filter("condition_id IN (0, 1, 6)")
    ) == [
        (0, 1, 1, "cancer, lung (lung)", 2, 2),
        (1, 2, 1, "cancer, lung (lung)", 2, 2),
        (6, 0, 6, " ", 1, 0),
    ]


def test_acronym_expansion_picks_lowest_candidate_on_tie(spellings):
    assert collect_sorted(names.find_acronym_expansions(spellings)) == [
        (2, "LC", 2, "Lung Cancer", 1),
        (4, "XY", 0, None, 0),
    ]
