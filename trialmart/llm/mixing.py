"""Mix sources to target weights by hierarchical budgeting.

A token budget flows down a tree, by default of domains, languages and sources, and siblings share their parent's
budget by weight. A node that cannot supply its share gives all it has and its siblings make up the rest. Only
what a whole family cannot supply passes to the siblings of its parent. Each leaf then reads its documents in
epochs, freshly shuffled by a seed, and stops at its budget. Budgets are worked out on one row per node, and the
documents of a leaf are summed up in range slices, however many they are. All is done with built-in functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    when,
    xxhash64,
)

from trialmart.operators.joins import lookup_join
from trialmart.operators.ordering import with_running_totals_per_key
from trialmart.sources.scratch import materialize, materialize_with_metric


@dataclass(frozen=True)
class Level:
    """One level of the tree: the column that names its nodes, and their weights relative to their siblings.

    Names that are not listed, null included, weigh `other`. A weight of 0 shuts a node out.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.other, *self.weights.values())
        ):
            raise ValueError(
                f"weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, name: Column) -> Column:
        listed = [
            when(name == key, float(weight)) for key, weight in self.weights.items()
        ]
        return coalesce(*listed, lit(float(self.other)))


@dataclass(frozen=True)
class Mixture:
    """The tree from the top down, the budget, and how often a document may be read.

    The budget is `tokens`, or if that is None the `share` of all tokens in the corpus.
    """

    levels: tuple[Level, ...] = (Level("domain"), Level("lang"), Level("source"))
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0

    @property
    def path(self) -> list[str]:
        return [f"level_{depth}" for depth in range(len(self.levels))]

    def named_path(self) -> list[Column]:
        return [
            col(key).alias(level.column) for key, level in zip(self.path, self.levels)
        ]


def count_words(text: Column) -> Column:
    """The number of runs of characters between white space: a measure of tokens that needs no tokenizer."""
    return regexp_count(text, lit(r"\S+"))


def _allocate_child_budgets(nodes: DataFrame, path: list[str]) -> DataFrame:
    """Split each parent's `budget` among its children in whole tokens, by `weight` but within each `capacity`.

    The children get min(capacity, rate · weight). If they are ordered by the rate at which they run dry, the
    right rate is the highest of those that result from taking all children before some point as dry.
    """
    siblings = Window.partitionBy(lit(0), *path[:-1]).orderBy(
        col("capacity") / col("weight"), path[-1]
    )
    before = siblings.rowsBetween(Window.unboundedPreceding, -1)
    so_far = siblings.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = siblings.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    tokens_left = col("budget") - coalesce(F.sum("capacity").over(before), lit(0))
    weight_left = F.sum("weight").over(everyone) - coalesce(
        F.sum("weight").over(before), lit(0.0)
    )
    rated = nodes.withColumn("rate", tokens_left / greatest(weight_left, "weight"))
    exact = rated.withColumn(
        "exact", least("capacity", F.max("rate").over(everyone) * col("weight"))
    )

    # Rounding down leaves a few tokens over, which go to the first children with room for one more.
    has_room = floor("exact") < col("capacity")
    left_over = col("budget") - F.sum(floor("exact")).over(everyone)
    extra = has_room & (count_if(has_room).over(so_far) <= left_over)
    return exact.select(
        *path, "supply", (floor("exact") + extra.cast("long")).alias("budget")
    )


def _compute_leaf_budgets(
    sized: DataFrame, corpus_tokens: int, mixture: Mixture
) -> DataFrame:
    path = mixture.path
    weights = [level.weight_of(col(key)) for key, level in zip(path, mixture.levels)]
    leaves = materialize(
        sized.filter(least(*weights, lit(1.0)) > 0)
        .groupBy(*path)
        .agg(
            F.sum("tokens").alias("supply"),
            floor(F.sum("tokens") * mixture.max_epochs).alias("capacity"),
        )
    )
    total = (
        round(corpus_tokens * mixture.share)
        if mixture.tokens is None
        else mixture.tokens
    )
    budgets = None
    for depth, weight in enumerate(weights, start=1):
        nodes = leaves.groupBy(*path[:depth]).agg(
            *(F.sum(name).alias(name) for name in ("supply", "capacity"))
        )
        if budgets is None:
            funded = nodes.withColumn("budget", lit(total).cast("long"))
        else:
            funded = lookup_join(nodes, budgets.drop("supply"), path[: depth - 1])
        budgets = _allocate_child_budgets(
            funded.withColumn("weight", weight), path[:depth]
        )
    return materialize(budgets)


def _with_token_counts(
    docs: DataFrame, mixture: Mixture, tokens: Column | None
) -> tuple[DataFrame, int]:
    size = (count_words(col("text")) if tokens is None else tokens).cast("long")
    keys = [
        col(level.column).alias(key) for key, level in zip(mixture.path, mixture.levels)
    ]
    rows = docs.select("doc_id", *keys, greatest(size, lit(0)).alias("tokens"))
    sized, corpus_tokens = materialize_with_metric(rows, F.sum("tokens"))
    return sized.filter("tokens > 0"), corpus_tokens or 0


def plan_budgets(
    docs: DataFrame, mixture: Mixture, *, tokens: Column | None = None
) -> DataFrame:
    """What `mix_sources` would take: each leaf that is not shut out, with its `supply` and its `budget` in tokens."""
    return _compute_leaf_budgets(
        *_with_token_counts(docs, mixture, tokens), mixture
    ).select(*mixture.named_path(), "supply", "budget")


def mix_sources(
    docs: DataFrame, mixture: Mixture, *, tokens: Column | None = None, seed: int = 0
) -> DataFrame:
    """Select from `docs` (`doc_id`, `text` and the columns of the levels); one row per reading of a document.

    The columns are `doc_id`, those of the levels, `epoch` (from 0), the document's `tokens` (by default its words)
    and `tokens_taken`. That is all of them except in the last document of a leaf, so every leaf meets its budget
    exactly. If the corpus cannot supply the total within `max_epochs`, the result is all that it can.

    Documents without tokens, null texts included, are never selected. Null names a node like any other name. Rows
    with null or repeated ids are separate documents, and ties in the shuffle go by id and then by size.
    """
    path = mixture.path
    sized, corpus_tokens = _with_token_counts(docs, mixture, tokens)
    plan = _compute_leaf_budgets(sized, corpus_tokens, mixture).selectExpr(
        *path, "int(budget div supply) AS whole_epochs", "budget % supply AS rest"
    )
    # Whole epochs take every document, so only the order of the last one has to be worked out.
    drawn = lookup_join(sized, plan, path).withColumn(
        "draw", xxhash64(lit(seed), "whole_epochs", "doc_id")
    )
    summed = with_running_totals_per_key(
        drawn, path, ["draw", "doc_id", "tokens"], reached=col("tokens")
    )

    in_last_epoch = least("tokens", col("rest") - (col("reached") - col("tokens")))
    readings = array_append(array_repeat("tokens", col("whole_epochs")), in_last_epoch)
    read = summed.select(
        "doc_id", *path, "tokens", posexplode(readings).alias("epoch", "tokens_taken")
    )
    return read.filter("tokens_taken > 0").select(
        "doc_id", *mixture.named_path(), "epoch", "tokens", "tokens_taken"
    )
