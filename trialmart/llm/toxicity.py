"""Toxicity scoring with multiple-instance learning: train a sentence classifier from document-level labels.

A logistic model predicts the probability that each sentence is toxic, and a document is toxic if any of its
sentences is (noisy-or; Viola, Platt and Zhang, 2005). One clearly toxic sentence therefore flags even a long document,
and the sentence scores locate it. A sentence's score depends only on its own words, so adding text never lowers a
document's score. Thousands of low sentence scores could also add up to a false positive; training on long non-toxic
bags keeps those scores low enough.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from trialmart.llm.arrays import build_list_array, counts_to_offsets
from trialmart.llm.characters import (
    SPACE,
    TextBlock,
    RollingHash,
    blocks,
    hash_to_buckets,
)
from trialmart.llm.examples import TrainingExamples, sample_examples
from trialmart.llm.workers import ship_library

FEATURE_BITS = 20
# A word's features are the full word and its prefixes of these lengths, which its inflected forms share.
STEM_LENGTHS = (3, 5, 7)

_SENTENCE_TERMINATORS = [ord(mark) for mark in ".!?"]
_HARD_BREAKS = [ord(mark) for mark in "\n。！？"]
_TOXICITY_RESULT_SCHEMA = "STRUCT<score: DOUBLE, offences: ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>>"


class _Sentences(NamedTuple):
    """Sentences with at least one word. `features` has one column per word, in order across all sentences."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_counts: np.ndarray
    features: np.ndarray


def _featurize_sentences(block: TextBlock) -> _Sentences:
    codes, letters = block.codes, block.letters()
    word_starts, word_ends = (
        np.flatnonzero(np.diff(letters != SPACE, prepend=False)).reshape(-1, 2).T
    )
    boundaries = np.flatnonzero(
        np.isin(codes, _HARD_BREAKS)
        | np.isin(codes, _SENTENCE_TERMINATORS) & (np.roll(codes, -1) <= SPACE)
    )
    boundary_indices = np.searchsorted(boundaries, word_starts)
    first_word_indices = np.flatnonzero(np.diff(boundary_indices, prepend=-1))

    hashes = RollingHash(letters)
    stem_hashes = [
        hashes.of(word_starts, np.minimum(word_ends, word_starts + n)) + np.uint64(n)
        for n in STEM_LENGTHS
    ]
    features = hash_to_buckets(
        np.stack([hashes.of(word_starts, word_ends), *stem_hashes]), FEATURE_BITS
    ).astype(np.int32)

    starts = word_starts[first_word_indices]
    terminator_positions = boundaries[boundary_indices[first_word_indices]]
    passages = block.passages_at(starts)
    shift = (block.text_offsets - block.starts)[passages]
    ends = terminator_positions + (codes[terminator_positions] != ord("\n"))
    word_counts = np.diff(first_word_indices, append=len(word_starts))
    return _Sentences(
        block.rows[passages], starts + shift, ends + shift, word_counts, features
    )


def _sum_word_scores(word_scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        word_scores, counts_to_offsets(word_counts)[:-1], dtype=np.float64
    )


def _log_odds_to_hazards(log_odds: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that each sentence is non-toxic. Noisy-or sums these per document."""
    return np.logaddexp(0, log_odds)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic sentence model with one weight for each of the `2**FEATURE_BITS` hashed features, and a bias."""

    weights: np.ndarray
    bias: float

    def assess(
        self, texts: list[bytes | None], sentence_threshold: float
    ) -> pa.StructArray:
        """Return each UTF-8 text's score and its sentences at or above the threshold. `texts` must not be empty."""
        block_results = [
            (
                sentences.rows,
                sentences.starts,
                sentences.ends,
                _sum_word_scores(
                    self.weights[sentences.features].sum(0), sentences.word_counts
                ),
            )
            for sentences in map(_featurize_sentences, blocks(texts))
        ]
        rows, starts, ends, weight_sums = map(np.concatenate, zip(*block_results))
        hazards = _log_odds_to_hazards(weight_sums + self.bias)
        scores = -np.expm1(-hazards)
        text_scores = -np.expm1(-np.bincount(rows, hazards, len(texts)))

        is_toxic = scores >= sentence_threshold
        spans = pa.StructArray.from_arrays(
            [starts[is_toxic], ends[is_toxic], scores[is_toxic]],
            ["start", "end", "score"],
        )
        spans_by_text = build_list_array(
            counts_to_offsets(np.bincount(rows[is_toxic], minlength=len(texts))), spans
        )
        return pa.StructArray.from_arrays(
            [text_scores, spans_by_text], ["score", "offences"]
        )


def _deduplicate_words(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of the distinct words, and each input word's index into them."""
    word_keys = features[0].astype(np.int64) << FEATURE_BITS | features[-1]
    _, first_indices, word_indices = np.unique(
        word_keys, return_index=True, return_inverse=True
    )
    return features[:, first_indices], word_indices.astype(np.int32)


def _build_bags_of_words(
    texts: list[bytes | None],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each sentence's text index and word count, the vocabulary features, and each word's vocabulary index."""
    block_results = [
        (sentences.rows, sentences.word_counts, *_deduplicate_words(sentences.features))
        for sentences in map(_featurize_sentences, blocks(texts))
    ]
    rows, word_counts, vocabularies, local_indices = zip(*block_results)
    features, local_to_global = _deduplicate_words(np.concatenate(vocabularies, axis=1))
    offsets = counts_to_offsets([vocabulary.shape[1] for vocabulary in vocabularies])
    word_indices = np.concatenate(
        [
            local_to_global[offset:][indices]
            for offset, indices in zip(offsets, local_indices)
        ],
        dtype=np.intp,
    )
    return np.concatenate(rows), np.concatenate(word_counts), features, word_indices


def _fit_with_adam(
    examples: TrainingExamples, negative_weight: float, l1: float, l2: float, steps: int
) -> ToxicityModel:
    """Maximise the likelihood of the document labels with Adam, constraining the weights to be non-negative."""
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    is_toxic = np.array(examples.labels, bool)
    rows, word_counts, features, word_indices = _build_bags_of_words(
        examples.texts or [None]
    )
    if not is_toxic[rows].any():
        return ToxicityModel(weights, -np.inf)

    active_features, word_features = np.unique(features, return_inverse=True)
    sample_weights = (
        examples.weights
        / examples.weights.min()
        * np.where(is_toxic, 1, negative_weight)
    )

    theta = np.append(
        np.zeros(len(active_features)),
        np.log(sample_weights[is_toxic].sum() / sample_weights[rows].sum()),
    )
    first_moment = np.zeros_like(theta)
    second_moment = np.zeros_like(theta)
    for step in range(1, steps + 1):
        sentence_hazards = _log_odds_to_hazards(
            _sum_word_scores(theta[word_features].sum(0)[word_indices], word_counts)
            + theta[-1]
        )
        text_hazards = np.bincount(rows, sentence_hazards, len(is_toxic)).clip(1e-6, 50)
        sentence_grads = (
            sample_weights * np.where(is_toxic, -1 / np.expm1(text_hazards), 1)
        )[rows] * -np.expm1(-sentence_hazards)
        word_grads = np.bincount(word_indices, np.repeat(sentence_grads, word_counts))
        gradient = (
            sum(
                np.bincount(feature_indices, word_grads, len(theta))
                for feature_indices in word_features
            )
            + l1
            + l2 * theta
        )
        gradient[-1] = sentence_grads.sum()

        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = 0.6 * min(1, 2 * (steps - step + 1) / steps)
        # An epsilon of 1 damps updates to rare features, so words shared across documents are fitted before spurious ones.
        theta -= (
            learning_rate
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1)
        )
        np.maximum(theta[:-1], 0, out=theta[:-1])
    weights[active_features] = theta[:-1]
    return ToxicityModel(weights, float(theta[-1]))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 8_000,
    max_bytes: int = 16 * 2**20,
    negative_weight: float = 16,
    l1: float = 0.15,
    l2: float = 0.02,
    steps: int = 60,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the sentence model on `docs` (`doc_id`, `text`) and their `labels` (`doc_id`, `toxic`, 0 or 1).

    Training uses a roughly class-balanced sample of at most `max_rows` whole texts and `max_bytes`, reweighted to
    the true class proportions. Non-toxic texts are further weighted by `negative_weight`, which under noisy-or is
    equivalent to making their bags that many times longer. Increase it for book-length documents, at the cost of
    a few more false negatives. Null labels are ignored. If there are no toxic examples, every text scores 0.
    """
    boolean_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("label")
    )
    return _fit_with_adam(
        sample_examples(docs, boolean_labels, max_rows, max_bytes, seed),
        negative_weight,
        l1,
        l2,
        steps,
    )


def _build_toxicity_column(
    spark: SparkSession, model: ToxicityModel, sentence_threshold: float
) -> Column:
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf(_TOXICITY_RESULT_SCHEMA)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield broadcast_model.value.assess(texts.to_pylist(), sentence_threshold)

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return score_batches.asNondeterministic()(col("text").cast("binary"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.2
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `offences` for each row of `docs`, without a shuffle.

    `offences` lists the sentences that score at least `sentence_threshold`, in order, each with its `score` and its
    `start` and `end` offsets in code points (zero-based, end exclusive). Null texts and texts with no words score 0.
    Rows with a null or duplicate id are scored like any other.
    """
    scored = docs.select(
        "doc_id",
        _build_toxicity_column(docs.sparkSession, model, sentence_threshold).alias(
            "assessment"
        ),
    )
    return scored.select("doc_id", "assessment.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows whose `score_toxicity` score is strictly below `threshold`, keeping all columns."""
    return docs.filter(
        _build_toxicity_column(docs.sparkSession, model, np.inf)["score"] < threshold
    )
