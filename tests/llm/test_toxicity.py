import math
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from tests.builders import make_df
from tests.llm.corpus import documents, make_paragraph, make_sentence
from trialmart.llm import queries
from trialmart.llm.characters import BLOCK_CHARS
from trialmart.llm.examples import sample_examples
from trialmart.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity

# Insults made up for these tests.
INSULTS = ("blorfus", "snarvel", "quozzit")
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def make_toxic_sentence(rng: random.Random) -> str:
    return make_sentence(rng).replace(" ", f" {rng.choice(INSULTS)} ", 1)


def make_labelled_texts(seed: int, count: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    sentences = [
        make_toxic_sentence(rng) if doc_id % 5 == 0 else make_sentence(rng)
        for doc_id in range(count)
    ]
    texts = [
        f"{make_paragraph(rng, rng.randint(1, 12))} {sentence}\n{make_paragraph(rng, rng.randint(0, 12))}"
        for sentence in sentences
    ]
    return [(doc_id, text, int(doc_id % 5 == 0)) for doc_id, text in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_texts(0, 300),
        (300, None, 0),
        (301, "", 1),
        (302, "Blorfus.", None),
        (None, "Blorfus.", 0),
    ]
    rows += rows[:3]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, toxic) for doc_id, _, toxic in rows] + [(999, 1)],
    )
    return fit_toxicity_model(documents(spark, [row[:2] for row in rows]), labels_df)


def test_classifies_unseen_documents(spark, model):
    rows = make_labelled_texts(1, 200)
    docs_df = documents(spark, [row[:2] for row in rows])
    assert [
        int(row.score >= 0.5)
        for row in sorted(score_toxicity(docs_df, model).collect())
    ] == [row[2] for row in rows]
    assert sorted(drop_toxic(docs_df, model).collect()) == sorted(
        docs_df.filter("doc_id % 5 != 0").collect()
    )


def test_locates_toxic_sentences_in_very_long_text(spark, model):
    rng = random.Random(2)
    first = make_toxic_sentence(rng)
    last = make_toxic_sentence(rng)
    text = f"😀 İ {make_paragraph(rng, 3)} {first} {make_paragraph(rng, BLOCK_CHARS // 20)}\n{last[:-1]}"
    [row] = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert len(text) > 2 * BLOCK_CHARS
    assert [text[span.start : span.end] for span in row.offences] == [first, last[:-1]]
    assert row.score > 0.9


def test_long_clean_text_is_not_classified_as_toxic(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    fitted_model = fit_toxicity_model(docs_df, labels_df.filter(~queries.held_out()))
    clean_df = docs_df.join(
        labels_df.filter("toxic = 0").filter(~queries.held_out()), "doc_id"
    ).orderBy("doc_id")
    long_text = "\n".join(row.text for row in clean_df.collect())
    assert len(long_text) > 500_000
    assert (
        score_toxicity(documents(spark, [(1, long_text)]), fitted_model).first().score
        < 0.5
    )


def test_document_score_is_noisy_or_of_logistic_sentence_scores(spark, model):
    rng = random.Random(5)
    words = ["ea", "ou", "an", "thing", "blorfus", "snarvel"]
    single_word_rows = (
        score_toxicity(documents(spark, enumerate(words)), model)
        .orderBy("doc_id")
        .collect()
    )
    weights = {
        word: math.log(row.score / (1 - row.score)) - model.bias
        for word, row in zip(words, single_word_rows)
    }

    texts, expected = [], []
    for num_sentences in (1, 4, 63, 65, 300, 3000):
        sentences = [
            rng.choices(words, [400] * 4 + [1, 1], k=rng.randint(1, 5))
            for _ in range(num_sentences)
        ]
        texts.append(
            "".join(
                " ".join(sentence).title() + rng.choice([". ", "! ", "?\n\n12.\n"])
                for sentence in sentences
            )
        )
        probabilities = [
            1 / (1 + math.exp(-model.bias - sum(map(weights.get, sentence))))
            for sentence in sentences
        ]
        expected.append(
            (
                pytest.approx(1 - math.prod(1 - p for p in probabilities)),
                pytest.approx(probabilities),
            )
        )

    scored_rows = (
        score_toxicity(documents(spark, enumerate(texts)), model, 0)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.score, [span.score for span in row.offences]) for row in scored_rows
    ] == expected


def test_appending_clean_text_never_lowers_score(spark, model):
    texts = [
        f"Snarvel. {make_paragraph(random.Random(6), num_sentences)}"
        for num_sentences in (0, 20, 200, 5000)
    ]
    scores = [
        row.score
        for row in score_toxicity(documents(spark, enumerate(texts)), model).collect()
    ]
    assert scores == sorted(scores) and scores[0] >= 0.5


def test_toxicity_threshold_is_inclusive(spark, model):
    zero_weight_model = replace(model, weights=model.weights * 0, bias=0.0)
    docs_df = documents(spark, [(1, "An.")])
    assert score_toxicity(docs_df, zero_weight_model).first().score == 0.5
    assert drop_toxic(docs_df, zero_weight_model).isEmpty()


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " ... 42 "),
        (None, "Blorfus"),
        (4, "Blorfus"),
        (4, "Blorfus"),
        (5, "x" * 300_000),
    ]
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    assert [(row.doc_id, round(row.score)) for row in scored_rows] == [
        (i, int(text == "Blorfus")) for i, text in rows
    ]
    assert [row.score for row in scored_rows[:3]] == [0, 0, 0]


def test_model_without_training_examples_scores_zero(spark):
    empty_model = fit_toxicity_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "Blorfus")]), empty_model).first().score
        == 0
    )


def test_training_sample_is_bounded_balanced_and_reweighted(spark):
    docs_df = documents(
        spark, [(doc_id, "x" * (10 if doc_id else 5000)) for doc_id in range(1000)]
    )
    labels_df = docs_df.select("doc_id", (col("doc_id") < 100).alias("label"))
    examples = sample_examples(docs_df, labels_df, max_rows=60, max_bytes=400, seed=0)
    assert (examples.labels.count(True), examples.labels.count(False)) == (20, 20)
    assert examples.weights.sum() == pytest.approx(1000)


def test_held_out_accuracy_on_sample_data_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    flipped_labels_df = labels_df.withColumn(
        "toxic", when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    predictions = (
        queries.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert sum(row.predicted == row.toxic for row in predictions) >= 0.93 * len(
        predictions
    )
    assert sum(row.predicted for row in predictions if row.toxic) >= 0.6 * sum(
        row.toxic for row in predictions
    )
