"""Trial enrollment and stop reason analytics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    desc,
    explode,
    percentile_approx,
)

from trialmart import views
from trialmart.codes import ANALYSIS_START, STOPPED_STATUSES
from trialmart.functions.lists import map_adjacent_pairs
from trialmart.functions.text import lower_words
from trialmart.operators.rows import top_n_per_key
from trialmart.sources.tables import Tables

_PERCENTILES = (25, 50, 75, 95)


def estimate_enrollment_quantiles(
    tables: Tables, since: date = ANALYSIS_START, accuracy: int = 1000
) -> DataFrame:
    """Return approximate percentiles of positive enrollment per phase and start year.

    The relative rank error is at most `1 / accuracy`.
    """
    quantiles = percentile_approx(
        "enrollment_count", [percentile / 100 for percentile in _PERCENTILES], accuracy
    )
    return (
        views.filter_trials_by_start_date(tables, since)
        .filter(col("enrollment_count") >= 1)
        .groupBy("phase", views.start_year())
        .agg(
            count("*").alias("trial_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(_PERCENTILES)
            ),
        )
    )


def find_top_stop_reason_bigrams(tables: Tables, top_n: int = 25) -> DataFrame:
    """Return the `top_n` bigrams in `why_stopped` for each stopped status, ranked by trial count."""
    stopped_trials = tables.trials.filter(
        views.has_status(*STOPPED_STATUSES) & col("why_stopped").isNotNull()
    )
    bigrams = array_distinct(
        map_adjacent_pairs(
            col("words"), lambda first, second: concat_ws(" ", first, second)
        )
    )
    counts = (
        stopped_trials.select(
            "overall_status", lower_words("why_stopped").alias("words")
        )
        .select("overall_status", explode(bigrams).alias("phrase"))
        .groupBy("overall_status", "phrase")
        .agg(count("*").alias("trial_count"))
    )
    ranked = top_n_per_key(
        counts,
        ["overall_status"],
        [desc("trial_count"), "phrase"],
        top_n,
        "phrase_rank",
    )
    return ranked.select("overall_status", "phrase_rank", "phrase", "trial_count")
