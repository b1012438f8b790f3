"""The twelve dashboard reports. Each is a function that takes the six tables and returns a sorted DataFrame.

Ties are broken by the grouping columns, so row order is deterministic.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from trialmart.reports import geography, overview, sponsors, treatments
from trialmart.sources.tables import Tables

Report = Callable[[Tables], DataFrame]

# Maps each file name expected by the dashboard's data sources to its report.
DASHBOARD_FILES: dict[str, Report] = {
    "q1_1_kpis.csv": overview.headline_kpis,
    "q1_2_trials_over_time.csv": overview.starts_by_year_phase,
    "q1_3_status_breakdown.csv": overview.status_mix,
    "q2_1_class_completion_rates.csv": sponsors.class_completion,
    "q2_2_top_20_sponsors.csv": sponsors.top_sponsors,
    "q2_3_duration_by_class.csv": sponsors.class_duration,
    "q3_1_top_25_conditions.csv": treatments.top_conditions,
    "q3_2_intervention_types.csv": treatments.intervention_mix,
    "q3_3_intervention_over_time.csv": treatments.intervention_trend,
    "q4_1_trials_by_country.csv": geography.sites_by_country,
    "q4_2_trials_by_us_state.csv": geography.sites_by_state,
    "q4_3_geographic_reach_by_class.csv": geography.class_reach,
}

# Decimal places for each ratio column in the exported files. All other numbers are integers.
DECIMAL_PLACES = {
    "percentage": 1,
    "completion_rate_pct": 1,
    "avg_duration_years": 1,
    "avg_countries_per_trial": 2,
}
