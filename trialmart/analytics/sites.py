"""Facility and country analytics for trial sites."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from trialmart import views
from trialmart.codes import ANALYSIS_START
from trialmart.functions.text import is_filled
from trialmart.operators.joins import lookup_join
from trialmart.operators.rows import top_n_per_key
from trialmart.sources.tables import Tables

FACILITY_KEY = ("country", "facility_name", "city")

# Each HLL sketch has 2^precision buckets, giving a standard error of about 1.1%.
_SKETCH_PRECISION = 13


def top_facilities(
    tables: Tables, since: date = ANALYSIS_START, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` facilities in each country by distinct trial count."""
    named_sites = tables.locations.filter(
        is_filled("facility_name") & is_filled("country")
    )
    counts = (
        named_sites.select("nct_id", *FACILITY_KEY)
        .distinct()
        .join(views.filter_trials_by_start_date(tables, since), "nct_id")
        .groupBy(*FACILITY_KEY)
        .agg(
            count("*").alias("trial_count"),
            count_if(views.is_active()).alias("active_trials"),
        )
    )
    sort_order = [desc("trial_count"), "facility_name", asc_nulls_last("city")]
    return top_n_per_key(
        counts, ["country"], sort_order, top_n, "facility_rank"
    ).select(
        "country",
        "facility_rank",
        "facility_name",
        "city",
        "trial_count",
        "active_trials",
    )


def reach_sketches(tables: Tables, since: date = ANALYSIS_START) -> DataFrame:
    """Return site counts and HyperLogLog sketches of trials and facility names per country and start year."""
    # HLL sketches ignore empty strings, which are valid values here. Hashing preserves them and is more compact.
    facility_hash = when(col("facility_name").isNotNull(), xxhash64("facility_name"))
    sites = tables.locations.filter(
        col("country").isNotNull() & col("nct_id").isNotNull()
    )
    return (
        lookup_join(
            sites.withColumn("facility", facility_hash),
            views.filter_trials_by_start_date(tables, since),
            ["nct_id"],
        )
        .groupBy("country", views.start_year())
        .agg(
            count("*").alias("site_count"),
            hll_sketch_agg(xxhash64("nct_id"), _SKETCH_PRECISION).alias("trials"),
            hll_sketch_agg("facility", _SKETCH_PRECISION).alias("facilities"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge HLL sketches to estimate distinct trials and facilities by (country, year), country and year."""
    grain = when(grouping("country") == 1, "year").when(
        grouping("start_year") == 1, "country"
    )
    grouped = sketches.groupingSets(
        [["country", "start_year"], ["country"], ["start_year"]],
        "country",
        "start_year",
    )
    return grouped.agg(
        grain.otherwise("country_year").alias("grain"),
        F.sum("site_count").alias("site_count"),
        hll_sketch_estimate(hll_union_agg("trials")).alias("approx_trials"),
        hll_sketch_estimate(hll_union_agg("facilities")).alias("approx_facilities"),
    ).select(
        "grain",
        "country",
        "start_year",
        "site_count",
        "approx_trials",
        "approx_facilities",
    )
