"""Audit how a cleaning pipeline's filters overlap and what each one removes under every filter order.

The texts are scanned once to build a table of failing row ids per filter. All later steps are joins on those ids.
The rows that pass a prefix of an order are those that pass a shorter prefix, anti-joined with one failure table.
Semi-joining them with another filter's table gives the rows it would remove next; its other failures are redundant.

The surviving rows depend only on the set of filters in a prefix, not their order, so the 600 steps of the 120 orders
of five filters share 32 prefixes. A prefix is encoded as a bitmask. Rows that pass all filters survive every prefix,
so they are counted once and excluded from the joins.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    inline,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    nvl,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    try_element_at,
    unhex,
)

from trialmart.operators.joins import lookup_join
from trialmart.operators.rows import union_all
from trialmart.sources.scratch import materialize, scratch_path

# With more filters than this, the orders to audit must be passed explicitly.
MAX_FILTERS_FOR_ALL_ORDERS = 7

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class QualityFilter:
    """A filter that fails a row if `evidence`, an expression over the documents, is true.

    For filters that compare rows, `evidence` can be any compact value, and `failing` selects the failing rows from a
    DataFrame of `row_id`, `doc_id` and `evidence`.
    """

    evidence: Column
    failing: Callable[[DataFrame], DataFrame] = lambda df: df.filter("evidence")


def _text_or_empty() -> Column:
    return nvl("text", lit(""))


def _extract_words() -> Column:
    return regexp_extract_all(_text_or_empty(), lit(_WORD_PATTERN), 0)


def too_short(min_words: int) -> QualityFilter:
    """Reject texts with fewer than `min_words` words, split on ASCII whitespace."""
    return QualityFilter(size(_extract_words()) < min_words)


def repetitive(min_distinct_percent: int) -> QualityFilter:
    """Reject texts with under `min_distinct_percent` distinct words (case-sensitive). Texts without words pass."""
    distinct_count = size(array_distinct(_extract_words())).cast("long")
    word_count = size(_extract_words()).cast("long")
    return QualityFilter(100 * distinct_count < min_distinct_percent * word_count)


def shouting(max_capital_percent: int) -> QualityFilter:
    """Reject texts in which more than `max_capital_percent` of the code points are uppercase A-Z."""
    uppercase_count = regexp_count(_text_or_empty(), lit("[A-Z]")).cast("long")
    return QualityFilter(
        100 * uppercase_count
        > max_capital_percent * length(_text_or_empty()).cast("long")
    )


def matching(pattern: str) -> QualityFilter:
    """Reject texts that contain a match for the regular expression."""
    return QualityFilter(_text_or_empty().rlike(pattern))


def exact_duplicate() -> QualityFilter:
    """Reject texts with the same SHA-256 as a lower id, even if that row is removed too. Null ids are ignored."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        id_bounds_df = df.groupBy("evidence").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        return lookup_join(
            df, id_bounds_df.filter("first_id < last_id"), ["evidence"]
        ).filter("doc_id > first_id")

    return QualityFilter(unhex(sha2(_text_or_empty(), 256)), find_duplicates)


@dataclass(frozen=True)
class FilterFailures:
    """All `rows` (`row_id`, `doc_id`, `part`), plus a materialized table of failing `row_id`s for each filter."""

    rows: DataFrame
    by_filter: Mapping[str, DataFrame]

    def survivors(self, filter_names: Iterable[str]) -> DataFrame:
        """Return the rows that pass all the named filters."""
        df = self.rows
        for name in filter_names:
            df = df.join(self.by_filter[name], "row_id", "left_anti")
        return df

    def removed_by(self, name: str, after: Iterable[str] = ()) -> DataFrame:
        """Return the rows a filter removes once the `after` filters have run, to inspect the rows behind a count."""
        return self.survivors(after).join(self.by_filter[name], "row_id", "left_semi")


def find_failures(
    docs_df: DataFrame,
    filters: Mapping[str, QualityFilter],
    part: Column | str = "source",
) -> FilterFailures:
    """Evaluate every filter on every row of `docs_df` in one scan. Null `text` and `part` values are treated as ''.

    Each row gets a unique `row_id`, so rows are counted individually even if their `doc_id` is null or duplicated.
    """
    part = nvl(
        (col(part) if isinstance(part, str) else part).cast("string"), lit("")
    ).alias("part")
    evidence_columns = [
        rule.evidence.alias(f"evidence_{index}")
        for index, rule in enumerate(filters.values())
    ]
    evaluated_df = materialize(
        docs_df.select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            part,
            *evidence_columns,
        )
    )
    failures_by_filter = {}
    for index, (name, rule) in enumerate(filters.items()):
        evidence_df = evaluated_df.select(
            "row_id", "doc_id", col(f"evidence_{index}").alias("evidence")
        )
        failures_by_filter[name] = materialize(
            rule.failing(evidence_df).select("row_id")
        )
    return FilterFailures(
        evaluated_df.select("row_id", "doc_id", "part"), failures_by_filter
    )


def _build_filter_steps(
    filter_bits: Mapping[str, int],
    orders: Iterable[Sequence[str]] | None,
    separator: str,
) -> list[dict]:
    if (
        not 0
        < len(filter_bits)
        <= (MAX_FILTERS_FOR_ALL_ORDERS if orders is None else 62)
    ):
        raise ValueError(
            f"need 1 to {MAX_FILTERS_FOR_ALL_ORDERS} filters, or up to 62 and a list of orders"
        )
    orders = list(
        dict.fromkeys(
            map(tuple, permutations(filter_bits) if orders is None else orders)
        )
    )
    if not orders or any(sorted(order) != sorted(filter_bits) for order in orders):
        raise ValueError(
            "need at least one order, and each must name every filter once"
        )
    return [
        {
            "filter_order": separator.join(order),
            "step": step,
            "filter": name,
            "prefix": prefix,
            "bit": filter_bits[name],
        }
        for order in orders
        for step, (name, prefix) in enumerate(
            zip(order, accumulate(map(filter_bits.get, order), initial=0)), start=1
        )
    ]


def _flag_matching_rows(
    df: DataFrame, lookup_df: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    flagged_df = lookup_join(
        df,
        lookup_df.select(join_key)
        .dropna()
        .distinct()
        .withColumn(flag_column, lit(True)),
        [join_key],
        "left",
    )
    return flagged_df.fillna(False, [flag_column])


def _find_survivors_by_prefix(
    candidates_df: DataFrame,
    failures_by_bit: Mapping[int, DataFrame],
    prefixes: set[int],
) -> DataFrame:
    """Return one row per candidate and `prefix` it passes. One anti-join per filter extends all prefixes at once."""
    spark = candidates_df.sparkSession
    scratch_dir = scratch_path(candidates_df.sparkSession, "survivors")
    base_df = candidates_df.withColumn("prefix", lit(0).cast("long"))
    paths = []
    survivors_df = base_df
    for bit, failed_df in failures_by_bit.items():
        parent_df = survivors_df.filter(
            col("prefix").isin(sorted({mask % bit for mask in prefixes if mask & bit}))
        )
        extended_df = parent_df.join(failed_df, "row_id", "left_anti").withColumn(
            "prefix", col("prefix") + bit
        )
        paths.append(f"{scratch_dir}/{bit}")
        extended_df.write.parquet(paths[-1])
        survivors_df = base_df.unionByName(
            spark.read.schema(base_df.schema).parquet(*paths)
        )
    return survivors_df


def _count_removals(
    failures: FilterFailures,
    label_dfs: list[DataFrame],
    steps: list[dict],
    filter_bits: Mapping[str, int],
) -> DataFrame:
    """Return each `part` with its `size` and a map from (prefix, filter bit) to removal counts, total and per label."""
    failures_by_bit = {filter_bits[name]: df for name, df in failures.by_filter.items()}
    full_mask = sum(filter_bits.values())
    prefixes_by_bit = {
        bit: {0, full_mask - bit}
        | {step["prefix"] for step in steps if step["bit"] == bit}
        for bit in failures_by_bit
    }

    candidates_df = failures.rows.join(
        union_all(failures_by_bit.values()), "row_id", "left_semi"
    )
    flag_columns = [f"label_{index}" for index in range(len(label_dfs))]
    for flag_column, ids_df in zip(flag_columns, label_dfs):
        candidates_df = _flag_matching_rows(
            candidates_df, ids_df, "doc_id", flag_column
        )
    survivors_df = _find_survivors_by_prefix(
        materialize(candidates_df.drop("doc_id")),
        failures_by_bit,
        set().union(*prefixes_by_bit.values()),
    )

    removals_df = union_all(
        survivors_df.filter(col("prefix").isin(sorted(prefixes_by_bit[bit])))
        .join(failed_df, "row_id", "left_semi")
        .withColumn("bit", lit(bit).cast("long"))
        for bit, failed_df in failures_by_bit.items()
    )
    counts_df = removals_df.groupBy("part", "prefix", "bit").agg(
        array(count("*"), *map(count_if, flag_columns)).alias("rows")
    )
    # The map size per part is bounded by the filter orders, regardless of the document count.
    removal_map = map_from_entries(
        collect_list(struct(struct("prefix", "bit"), "rows"))
    )
    sizes_df = failures.rows.groupBy("part").agg(count("*").alias("size"))
    return sizes_df.join(
        counts_df.groupBy("part").agg(removal_map.alias("removals")), "part", "left"
    )


def audit_filters(
    failures: FilterFailures,
    labelled_ids: Mapping[str, DataFrame] | None = None,
    *,
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Return counts, including zeros, per `part`, `filter_order` and 1-based `step`, for the given or all orders.

    - `kept`: rows remaining after the step; `removed`: rows dropped by its `filter`;
    - `redundant`: rows that fail the filter but were already removed; `unique_fails`: rows that fail only this filter;
    - one column per name in `labelled_ids`: removed rows whose `doc_id` is in that table;
    - `shapley`: the filter's removals summed over the orders. When all orders are audited, dividing by their number
      gives the filter's Shapley value, its share of all removed rows.

    An order is formatted as its filter names joined by `separator`. Duplicate ids in a `labelled_ids` table count
    once, and null ids never match. Empty input has no parts and so produces no rows.
    """
    labelled_ids, filter_bits = labelled_ids or {}, {
        name: 1 << index for index, name in enumerate(failures.by_filter)
    }
    steps = _build_filter_steps(filter_bits, orders, separator)
    steps_schema = "ARRAY<STRUCT<filter_order: STRING, step: INT, filter: STRING, prefix: BIGINT, bit: BIGINT>>"

    def get_removed_count(prefix: Column, count_index: int = 0) -> Column:
        counts = try_element_at(
            "removals", struct(prefix.cast("long").alias("prefix"), "bit")
        )
        return nvl(counts[count_index], lit(0))

    prefix = col("prefix")
    counts_df = _count_removals(
        failures, list(labelled_ids.values()), steps, filter_bits
    )
    steps_df = counts_df.select(
        "*", inline(from_json(lit(json.dumps(steps)), steps_schema))
    ).select(
        *("part", "filter_order", "step", "size", "filter"),
        get_removed_count(prefix).alias("removed"),
        (get_removed_count(lit(0)) - get_removed_count(prefix)).alias("redundant"),
        get_removed_count(sum(filter_bits.values()) - col("bit")).alias("unique_fails"),
        *(
            get_removed_count(prefix, count_index).alias(name)
            for count_index, name in enumerate(labelled_ids, start=1)
        ),
    )
    cumulative_removed = F.sum("removed").over(
        Window.partitionBy("part", "filter_order").orderBy("step")
    )
    return steps_df.select(
        *("part", "filter_order", "step"),
        (col("size") - cumulative_removed).alias("kept"),
        *("removed", "redundant", "unique_fails", *labelled_ids),
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
        "filter",
    )
