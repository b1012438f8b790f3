import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, lit, substring_index, xxhash64

from tests.llm.corpus import documents
from trialmart.llm import queries
from trialmart.llm.mixing import Level, Mixture, mix_sources, plan_budgets

MIXTURE_LEVELS = (
    Level("domain", {"web": 1, "books": 1, "spam": 0}),
    Level("lang", {"en": 3}),
    Level("source"),
)


def corpus(spark, word_counts: dict[str, int]):
    """Build ten-word documents from total word counts keyed by `domain/language/source`."""
    paths = [path for path, words in word_counts.items() for _ in range(words // 10)]
    docs = documents(
        spark,
        [
            (doc_id, "word " * 10, path.split("/")[1], path)
            for doc_id, path in enumerate(paths)
        ],
    )
    return docs.withColumn("domain", substring_index("source", "/", 1))


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        pytest.param(160, (30, 30, 20, 80), id="by weight"),
        pytest.param(
            400, (50, 100, 50, 200), id="a source is helped by its sibling alone"
        ),
        pytest.param(
            800, (50, 200, 150, 400), id="then by the other language of its domain"
        ),
        pytest.param(2000, (50, 200, 300, 1450), id="then by other domains"),
        pytest.param(9000, (50, 200, 300, 2000), id="until all is taken"),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, tokens, expected):
    word_counts = {
        "web/en/small": 50,
        "web/en/large": 200,
        "web/de/only": 300,
        "books/en/only": 2000,
    }
    budgets = plan_budgets(
        corpus(spark, word_counts | {"spam/en/only": 900}),
        Mixture(MIXTURE_LEVELS, tokens),
    )
    assert dict(budgets.select("source", "budget").collect()) == dict(
        zip(word_counts, expected)
    )


def reference_budgets(
    capacities: dict[tuple, int], budget: float, depth: int = 0
) -> dict[tuple, float]:
    """Allocate the budget by weight, capping groups at their capacity and reallocating until every share fits."""
    if depth == len(MIXTURE_LEVELS):
        return dict.fromkeys(capacities, budget)
    groups, budgets = defaultdict(dict), {}
    for path, capacity in capacities.items():
        groups[path[depth]][path] = capacity
    weights = {name: MIXTURE_LEVELS[depth].weights.get(name, 1) for name in groups}
    while weights:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: available
            for name, share in shares.items()
            if (available := sum(groups[name].values())) < share
        }
        for name, tokens in (capped or shares).items():
            budgets |= reference_budgets(groups[name], tokens, depth + 1)
            budget -= tokens
            del weights[name]
    return budgets


@pytest.mark.parametrize("share", [0.3, 1.4])
def test_budgets_match_reference_within_rounding(spark, share):
    rng = random.Random(1)
    leaves = [
        (rng.choice(["web", "books", "news"]), rng.choice(["en", "de", "fr"]), str(n))
        for n in range(40)
    ]
    word_counts = {path: 10 * int(rng.paretovariate(0.8) % 200 + 1) for path in leaves}
    docs = corpus(spark, {"/".join(path): words for path, words in word_counts.items()})
    actual = dict(
        plan_budgets(docs, Mixture(MIXTURE_LEVELS, share=share, max_epochs=2))
        .select("source", "budget")
        .collect()
    )
    total_budget = round(share * sum(word_counts.values()))
    expected = reference_budgets(
        {path: 2 * words for path, words in word_counts.items()}, total_budget
    )
    assert sum(actual.values()) == total_budget
    assert actual == pytest.approx(
        {"/".join(path): tokens for path, tokens in expected.items()},
        abs=len(MIXTURE_LEVELS),
    )


def test_fills_each_leaf_budget_in_seeded_epoch_order(spark, like_a_cluster):
    rng = random.Random(0)
    rows = [
        (
            n,
            "w " * rng.randint(1, 40),
            "en",
            "hot" if n % 3 else rng.choice(["a", "b", None]),
        )
        for n in range(900)
    ]
    docs = documents(spark, rows)
    mixture = Mixture((Level("source"),), tokens=19_001, max_epochs=2.5)
    budgets = dict(plan_budgets(docs, mixture).select("source", "budget").collect())
    assert sum(budgets.values()) == 19_001

    epochs_df = docs.select(
        "doc_id", "text", "source", explode(lit([0, 1, 2])).alias("epoch")
    )
    expected = []
    for doc_id, text, source, epoch in epochs_df.orderBy(
        "epoch", xxhash64(lit(5), "epoch", "doc_id")
    ).collect():
        if tokens_taken := min(len(text.split()), budgets[source]):
            expected.append((doc_id, epoch, tokens_taken))
            budgets[source] -= tokens_taken
    mixed_df = mix_sources(docs.repartition(5), mixture, seed=5)
    assert sorted(
        mixed_df.select("doc_id", "epoch", "tokens_taken").collect()
    ) == sorted(expected)
    assert max(epoch for _, epoch, _ in expected) == 2


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (None, "a"),
        (4, "w " * 200_000),
    ]
    mixed_df = mix_sources(documents(spark, rows), Mixture(share=5, max_epochs=2))
    sample_counts = Counter(
        (row.doc_id, row.tokens_taken) for row in mixed_df.collect()
    )
    assert sample_counts == {(3, 2): 4, (None, 1): 2, (4, 200_000): 2}


def test_handles_empty_input_and_zero_budget(spark):
    assert mix_sources(documents(spark, []), Mixture()).collect() == []
    assert (
        mix_sources(
            documents(spark, [(1, "a")]), replace(Mixture(), tokens=0)
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Level("lang", {"en": -1})


def test_query_meets_budget_and_weights_on_sample_data(spark, sample_dir):
    total_words = sum(
        len(doc.text.encode().split())
        for doc in queries.read_table(spark, sample_dir, "documents").collect()
    )
    tokens_by_domain = defaultdict(int)
    for row in queries.training_mixture(spark, sample_dir).collect():
        tokens_by_domain[row.domain] += row.tokens_taken
    assert sum(tokens_by_domain.values()) == total_words
    shares = {
        domain: tokens / total_words for domain, tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(queries.TRAINING_MIXTURE.levels[0].weights, abs=1e-4)
