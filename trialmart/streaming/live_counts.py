"""Incremental counts over a feed of study records in which newer records supersede older ones.

Streaming aggregations do not support retractions. Instead, each trial's contribution is kept in Spark's keyed state
and each micro-batch emits deltas: -1 for a trial's previous value and +1 for its new one. The deltas are applied to
the stored totals, so nothing is recomputed.

Each state key costs a Python call, and registries assign trial ids sequentially. State is therefore keyed by
*series*: the ids that differ only in their last three digits, at most 1,111 of them. A micro-batch touches only the
series of the trials it contains.

Stateful operators have no map-side aggregation, so records are first pre-aggregated per trial within each Arrow
batch. A hot trial then reaches its task as one row per few thousand records.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_sort,
    col,
    date_from_unix_date,
    from_json,
    lit,
    nvl,
    regexp_replace,
    struct,
    to_json,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trialmart import views
from trialmart.functions import fields
from trialmart.functions.dates import utc_date
from trialmart.functions.ratios import total
from trialmart.functions.text import is_filled
from trialmart.sources.scratch import materialize
from trialmart.sources.store import Draft, Store
from trialmart.streaming.sinks import update_store

# Schemas of the totals tables that these jobs publish.
TOTALS_SCHEMAS = {
    "status_mix": "overall_status STRING, trial_count BIGINT, percentage DOUBLE",
    "sites_by_country": "country STRING, trial_count BIGINT, site_count BIGINT",
    "daily_intake": """
        fetch_day DATE, record_count BIGINT, missing_id BIGINT, distinct_trials BIGINT, new_trials BIGINT
    """,
}

_INTAKE_COUNT_COLUMNS = ["record_count", "missing_id", "distinct_trials", "new_trials"]
_SERIES_SUFFIX_REGEX = r"[0-9]{1,3}\z"


def _apply_stateful_by_series(
    df: DataFrame,
    combine_fn: Callable,
    update_fn: Callable,
    output_schema: str,
    state_schema: str,
) -> DataFrame:
    """Pre-aggregate each Arrow batch with `combine_fn`, then pass each series' rows and state to `update_fn`."""

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from combine_fn(pa.table(batch)).rename_columns(
                batch.column_names
            ).to_batches()

    combined_df = df.mapInArrow(combine_batches, df.schema.toNullable())
    by_series = combined_df.withColumn(
        "series", regexp_replace("nct_id", _SERIES_SUFFIX_REGEX, "")
    ).groupBy("series")
    return by_series.applyInPandasWithState(
        update_fn, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def _compute_revision_deltas(records: DataFrame, value_col: Column) -> DataFrame:
    """Return the net change in `trials` per value of `value_col`, based on each trial's highest `record_id`."""

    def get_latest_per_trial(arrow_table: pa.Table) -> pa.Table:
        by_trial = arrow_table.sort_by("record_id").group_by(
            "nct_id", use_threads=False
        )
        return by_trial.aggregate([("record_id", "last"), ("claim", "last")])

    def update_latest_state(
        _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_by_trial = {trial[0]: trial for trial in zip(*state.getOption or ())}
        deltas = Counter()
        for pdf in batches:
            for nct_id, record_id, value in zip(
                pdf["nct_id"], pdf["record_id"].tolist(), pdf["claim"]
            ):
                _, previous_record_id, previous_value = latest_by_trial.get(
                    nct_id, (None, None, None)
                )
                if previous_record_id is None or record_id > previous_record_id:
                    latest_by_trial[nct_id] = nct_id, record_id, value
                    deltas[value] += 1
                    deltas[previous_value] -= 1
        if deltas:
            state.update(tuple(map(list, zip(*latest_by_trial.values()))))
        if delta_rows := [
            (value, delta) for value, delta in deltas.items() if value and delta
        ]:
            yield pd.DataFrame(delta_rows, columns=["claim", "trials"])

    # Serialize the value as a JSON struct, so any type becomes one string and null is distinct from no previous value.
    values_df = records.where(
        is_filled(fields.NCT_ID) & col("record_id").isNotNull()
    ).select(
        col(fields.NCT_ID).alias("nct_id"),
        "record_id",
        to_json(struct(value_col)).alias("claim"),
    )
    state_schema = (
        "nct_ids ARRAY<STRING>, record_ids ARRAY<BIGINT>, claims ARRAY<STRING>"
    )
    deltas_df = _apply_stateful_by_series(
        values_df,
        get_latest_per_trial,
        update_latest_state,
        "claim STRING, trials BIGINT",
        state_schema,
    )
    return deltas_df.withColumn(
        "claim", from_json("claim", records.select(value_col).schema)
    ).select("trials", "claim.*")


def status_changes(records: DataFrame) -> DataFrame:
    """Return trial count deltas per status, based on each trial's latest record."""
    deltas_df = _compute_revision_deltas(
        records, col(fields.OVERALL_STATUS).alias("overall_status")
    )
    return deltas_df.selectExpr("overall_status", "trials AS trial_count")


def country_changes(records: DataFrame) -> DataFrame:
    """Return trial and site count deltas per country, based on the sites in each trial's latest record."""
    deltas_df = _compute_revision_deltas(
        records,
        array_sort(array_compact(f"{fields.LOCATIONS}.country")).alias("countries"),
    )
    sites_expr = "transform(countries, (country, n) -> struct(country, NOT country <=> get(countries, n - 1) AS is_first))"
    return deltas_df.selectExpr("trials", f"inline({sites_expr})").selectExpr(
        "country", "if(is_first, trials, 0) AS trial_count", "trials AS site_count"
    )


def intake_changes(records: DataFrame) -> DataFrame:
    """Return deltas per UTC fetch day for the counts of records, missing ids, distinct trials and new trials.

    A late record counts toward the day it was fetched and can move its trial's first-seen date back to that day.
    """

    def sum_record_counts(arrow_table: pa.Table) -> pa.Table:
        return arrow_table.group_by(["nct_id", "day"], use_threads=False).aggregate(
            [("records", "sum")]
        )

    def update_intake_state(
        _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        days_by_trial = defaultdict(
            set, {nct_id: set(days) for nct_id, days in zip(*state.getOption or ())}
        )
        deltas = defaultdict(Counter)
        for pdf in batches:
            for nct_id, day, count in zip(
                pdf["nct_id"], pdf["day"].tolist(), pdf["records"].tolist()
            ):
                deltas[day]["record_count"] += count
                if not nct_id:
                    deltas[day]["missing_id"] += count
                elif day not in (days := days_by_trial[nct_id]):
                    if days:
                        deltas[min(days)]["new_trials"] -= 1
                    days.add(day)
                    deltas[min(days)]["new_trials"] += 1
                    deltas[day]["distinct_trials"] += 1
        state.update((list(days_by_trial), list(map(sorted, days_by_trial.values()))))
        delta_rows = [
            (day, *(day_deltas[name] for name in _INTAKE_COUNT_COLUMNS))
            for day, day_deltas in deltas.items()
        ]
        yield pd.DataFrame(delta_rows, columns=["day", *_INTAKE_COUNT_COLUMNS])

    downloads_df = records.where(col("fetched_at").isNotNull()).select(
        nvl(col(fields.NCT_ID), lit("")).alias("nct_id"),
        unix_date(utc_date("fetched_at")).alias("day"),
        lit(1).cast("long").alias("records"),
    )
    counts_schema = ", ".join(f"{name} BIGINT" for name in _INTAKE_COUNT_COLUMNS)
    state_schema = "nct_ids ARRAY<STRING>, days ARRAY<ARRAY<INT>>"
    deltas_df = _apply_stateful_by_series(
        downloads_df,
        sum_record_counts,
        update_intake_state,
        f"day INT, {counts_schema}",
        state_schema,
    )
    return deltas_df.select(
        date_from_unix_date("day").alias("fetch_day"), *_INTAKE_COUNT_COLUMNS
    )


_DELTA_FUNCTIONS = {
    "status_mix": status_changes,
    "sites_by_country": country_changes,
    "daily_intake": intake_changes,
}


def start_totals_stream(
    table: str,
    records: DataFrame,
    store: Store,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain a `TOTALS_SCHEMAS` table at `<store>/<table>`, deleting rows whose first count column drops to 0."""

    def apply_deltas(draft: Draft, deltas_df: DataFrame) -> None:
        key_col, *count_cols = deltas_df.columns
        combined_df = deltas_df.unionByName(
            draft.read(table, TOTALS_SCHEMAS[table]).select(key_col, *count_cols)
        )
        totals_df = (
            combined_df.groupBy(key_col)
            .agg(*(total(name).alias(name) for name in count_cols))
            .where(col(count_cols[0]) > 0)
        )
        # Statuses, countries and days have low cardinality, so one partition is enough. Percentages read the totals
        # twice, so materialize them first: a micro-batch must be read only once.
        totals_df = totals_df.coalesce(1)
        draft.replace(
            table,
            (
                views.with_percentage(materialize(totals_df))
                if table == "status_mix"
                else totals_df
            ),
        )

    return update_store(
        _DELTA_FUNCTIONS[table](records),
        store,
        apply_deltas,
        interval,
        state_partitions,
    )
