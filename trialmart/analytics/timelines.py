"""Time series analytics. Windows run over daily or monthly counts, so the date range bounds their partition size."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    max_by,
    product,
    sequence,
    stack,
    struct,
    trunc,
    try_element_at,
    when,
)

from trialmart import views
from trialmart.codes import (
    ANALYSIS_START,
    COMPLETED,
    TERMINATED,
    TREND_END,
    ONGOING_STATUSES,
)
from trialmart.functions.ratios import rounded_ratio
from trialmart.operators.joins import lookup_join, salted_join
from trialmart.operators.ordering import running_window
from trialmart.sources.scratch import materialize
from trialmart.sources.tables import Tables


def _count_starts_and_ends(
    periods: DataFrame, keys: list[str], start: Column, end: Column, time_col: str
) -> DataFrame:
    """Count the periods that `started` and `ended` per key and point in time, output as column `time_col`."""
    one, zero = lit(1), lit(0)
    events = periods.select(
        *keys,
        stack(lit(2), start, one, zero, end, zero, one).alias(
            time_col, "started", "ended"
        ),
    )
    return events.groupBy(*keys, time_col).agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended")
    )


def compute_condition_growth(
    tables: Tables, since: date = ANALYSIS_START, before: date = TREND_END
) -> DataFrame:
    """Return each condition's trial count, peak year and least-squares slope of starts, in trials per year."""
    years = range(since.year, (before - timedelta(days=1)).year + 1)
    yearly_counts = (
        tables.trial_conditions.distinct()
        .join(views.filter_trials_by_start_date(tables, since, before), "nct_id")
        .groupBy("condition_id", views.start_year())
        .count()
    )
    # Doubling the offsets from the midpoint year keeps them integers. Years without trials contribute
    # zero to the numerator, so they need no rows.
    doubled_midpoint = years[0] + years[-1]
    sum_of_products = F.sum((2 * col("start_year") - doubled_midpoint) * col("count"))
    sum_of_squares = sum((2 * year - doubled_midpoint) ** 2 for year in years)
    trends = yearly_counts.groupBy("condition_id").agg(
        F.sum("count").alias("trial_count"),
        max_by("start_year", struct("count", -col("start_year"))).alias("peak_year"),
        rounded_ratio(2 * sum_of_products, lit(sum_of_squares), 4).alias("slope"),
    )
    return trends.join(tables.conditions, "condition_id", "left_semi")


def compute_monthly_activity(
    tables: Tables, since: date = ANALYSIS_START, before: date = TREND_END
) -> DataFrame:
    """Count running, started and ended trials per country and month, including months with no activity.

    A trial runs from its start month through its completion month. Running counts are a cumulative sum
    of those two events, which avoids exploding to one row per trial and month.
    """
    first_month = since.replace(day=1)
    last_month = (before - timedelta(days=1)).replace(day=1)
    # Clamp out-of-range events to one extra month at either end; the lower one seeds the cumulative sum.
    # This bounds the number of map entries per country, so they fit in one row.
    lower_bound = add_months(lit(first_month), -1)
    upper_bound = add_months(lit(last_month), 1)

    def clamp_month(date_col: str) -> Column:
        return least(greatest(trunc(date_col, "month"), lower_bound), upper_bound)

    periods = views.get_trial_countries(tables).join(
        tables.trials.filter(views.has_positive_duration()), "nct_id"
    )
    counts_by_country = (
        _count_starts_and_ends(
            periods,
            ["country"],
            clamp_month("start_date"),
            clamp_month("completion_date"),
            "month",
        )
        .groupBy("country")
        .agg(
            map_from_entries(
                collect_list(struct("month", struct("started", "ended")))
            ).alias("ledger")
        )
    )

    month = col("month_start")
    started, ended = (
        coalesce(try_element_at("ledger", month)[field], lit(0))
        for field in ("started", "ended")
    )
    running = F.sum(started - ended).over(running_window(["country"], month)) + ended
    return (
        counts_by_country.withColumn(
            "month_start",
            explode(sequence(lower_bound, upper_bound, expr("INTERVAL 1 MONTH"))),
        )
        .select(
            "country",
            month,
            running.alias("running_trials"),
            started.alias("started_trials"),
            ended.alias("ended_trials"),
        )
        .filter(month.between(first_month, last_month))
    )


def count_overlapping_trials(tables: Tables) -> DataFrame:
    """For each active trial, condition and country, count the other trials with an overlapping date range.

    The count is the trials started by its completion date minus those ended before its start date. Both
    are cumulative sums per condition and country, which avoids a self-join.
    """
    market_key = ["condition_id", "country"]
    trial_periods = tables.trials.filter(views.has_positive_duration()).select(
        "nct_id", "start_date", "completion_date", views.is_active().alias("is_active")
    )
    condition_links = views.condition_links(tables).select("nct_id", "condition_id")
    trial_markets = materialize(
        salted_join(
            condition_links,
            views.get_trial_countries(tables).join(trial_periods, "nct_id"),
            ["nct_id"],
        )
    )

    daily_counts = _count_starts_and_ends(
        trial_markets, market_key, col("start_date"), col("completion_date"), "day"
    )
    cumulative_counts = daily_counts.select(
        *market_key,
        "day",
        F.sum("started").over(running_window(market_key, "day")).alias("started_by"),
        (F.sum("ended").over(running_window(market_key, "day")) - col("ended")).alias(
            "ended_before"
        ),
    )
    boundary_dates = trial_markets.filter("is_active").unpivot(
        ["nct_id", *market_key], ["start_date", "completion_date"], "edge", "day"
    )
    signed_count = when(col("edge") == "start_date", -col("ended_before")).otherwise(
        col("started_by")
    )
    return (
        lookup_join(boundary_dates, cumulative_counts, [*market_key, "day"])
        .groupBy("nct_id", *market_key)
        .agg((F.sum(signed_count) - 1).alias("competitors"))
    )


def estimate_survival_by_phase(
    tables: Tables, since: date = ANALYSIS_START, cutoff_date: date = TREND_END
) -> DataFrame:
    """Return the Kaplan-Meier estimate, per phase, of the share of trials still running by days since start.

    Trials still running at `cutoff_date` are right-censored. A mean over finished trials would ignore
    them and underestimate duration.
    """
    is_finished = (
        views.has_status(COMPLETED, TERMINATED) & views.has_positive_duration()
    )
    observed_trials = views.filter_trials_by_start_date(
        tables, since, cutoff_date
    ).filter(is_finished | views.has_status(*ONGOING_STATUSES))
    ended_before_cutoff = is_finished & (col("completion_date") < cutoff_date)
    observation_end = when(ended_before_cutoff, col("completion_date")).otherwise(
        lit(cutoff_date)
    )
    duration_counts = observed_trials.groupBy(
        "phase", datediff(observation_end, "start_date").alias("day_no")
    ).agg(count("*").alias("leaving"), count_if(ended_before_cutoff).alias("ended"))

    at_risk = F.sum("leaving").over(running_window(["phase"], desc("day_no")))
    survival_probability = product(1 - col("ended") / col("at_risk")).over(
        running_window(["phase"], "day_no")
    )
    return (
        duration_counts.select("phase", "day_no", at_risk.alias("at_risk"), "ended")
        .filter(col("ended") > 0)
        .withColumn("still_running", survival_probability)
    )
