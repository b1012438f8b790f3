"""Language identification that combines a page's text, declared language and URL host.

    P(language | text, declared, host)  ∝  P(text | language) · P(declared | language) · P(language | host)

The text model is naive Bayes on letter trigrams. The other two factors are estimated from the whole corpus by
grouped sums of the text-only posteriors, so a declared language is weighted by its observed reliability. A host's
prior is smoothed towards that of its site (registered domain), the site's towards that of its TLD, and the TLD's
towards the corpus distribution and its country's language (a Dirichlet hierarchy; MacKay and Peto, 1995).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from trialmart.llm.arrays import from_matrix
from trialmart.llm.characters import SPACE, TextBlock, blocks, hash_to_buckets
from trialmart.llm.examples import sample_examples
from trialmart.llm.workers import Columns, map_batches
from trialmart.operators.joins import lookup_join
from trialmart.sources.scratch import materialize

UNDETERMINED = "und"
TRIGRAM_BITS = 17

# Country-code TLDs grouped by the country's primary language.
TLDS_BY_LANGUAGE = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Fraction of a language's trigrams assumed to be noise, such as names and foreign words.
_NOISE = 0.01
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_REGISTERED_DOMAIN_PATTERN = (
    r"[^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)$"
)
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*\scontent\s*=\s*["']?\s*([a-z]+)""",
)
_BOILERPLATE_PATTERN = r"(?is)<(?:(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"


def _hash_trigrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter, and each passage's start offset among them."""
    letters = np.pad(block.letters(), 1, constant_values=SPACE).astype(np.uint64)
    positions = np.flatnonzero(letters[1:-1] != SPACE)
    trigrams = (letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:])[positions]
    return hash_to_buckets(trigrams, TRIGRAM_BITS), np.searchsorted(
        positions, block.starts
    )


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed trigrams per language. The first language, `und`, has a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def posteriors(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the language posteriors under a uniform prior, and the letter count, for each UTF-8 text."""
        scores = np.zeros((len(texts), len(self.languages)))
        letter_counts = np.zeros(len(texts), np.int64)
        for block in blocks(texts):
            trigrams, starts = _hash_trigrams(block)
            counts = np.diff(starts, append=len(trigrams))
            np.add.at(letter_counts, block.rows, counts)
            for language_scores, log_probs in zip(scores.T, self.log_probabilities):
                sums = np.add.reduceat(
                    log_probs[trigrams], starts[counts > 0], dtype=np.float64
                )
                np.add.at(language_scores, block.rows[counts > 0], sums)
        # Divide by 3: each letter is in three trigrams, which naive Bayes would count as independent evidence.
        odds = np.exp((scores - scores.max(axis=1, keepdims=True)) / 3)
        return odds / odds.sum(axis=1, keepdims=True), letter_counts


def fit_language_model(
    docs: DataFrame, *, max_rows: int = 8_000, max_bytes: int = 8 * 2**20, seed: int = 0
) -> LanguageModel:
    """Fit the text model on `docs` (`doc_id`, `text`, `lang`).

    Trains on a sample of at most `max_rows` untruncated texts and `max_bytes`, split equally across languages.
    Unlabeled rows are excluded; if all rows are unlabeled, the model classifies every text as `und`.
    """
    labels = docs.select("doc_id", nullif("lang", lit(UNDETERMINED)).alias("label"))
    examples = sample_examples(docs, labels, max_rows, max_bytes, seed)
    trigram_probs = {UNDETERMINED: np.full(2**TRIGRAM_BITS, 0.5**TRIGRAM_BITS)}
    for language in sorted(set(examples.labels)):
        texts = (
            text
            for text, label in zip(examples.texts, examples.labels)
            if label == language
        )
        counts = sum(
            np.bincount(_hash_trigrams(block)[0], minlength=2**TRIGRAM_BITS)
            for block in blocks(texts)
        )
        trigram_probs[language] = (1 - _NOISE) * counts / max(
            counts.sum(), 1
        ) + _NOISE * trigram_probs[UNDETERMINED]
    return LanguageModel(
        tuple(trigram_probs), np.log(list(trigram_probs.values())).astype(np.float32)
    )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract the input columns for `identify_languages` from `pages` (`page_id`, `url`, `html`).

    Tags, entities, comments, scripts, styles, navigation and footers are stripped from the text. The declared
    language comes from the `html` element, falling back to a `content-language` meta tag. Unparseable values are null.
    """

    def extract_or_null(text: Column, pattern: str) -> Column:
        return nullif(regexp_extract(text, pattern, 1), lit(""))

    return pages.select(
        "page_id",
        regexp_replace("html", _BOILERPLATE_PATTERN, " ").alias("text"),
        extract_or_null(lower("url"), _HOST_PATTERN).alias("host"),
        coalesce(
            *(
                extract_or_null(col("html"), pattern)
                for pattern in _DECLARED_LANGUAGE_PATTERNS
            )
        ).alias("declared"),
    )


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Extract the input columns for `identify_languages` from plain-text `docs` (`doc_id`, `text`, `source`).

    The source is used as the host. `declared` is null because there is no markup.
    """
    return docs.selectExpr(
        "doc_id", "text", "lower(source) AS host", "string(NULL) AS declared"
    )


def _score_text_languages(df: DataFrame, model: LanguageModel) -> DataFrame:
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        posteriors, letter_counts = model_bc.value.posteriors(batch["text"].to_pylist())
        yield {
            "by_text": from_matrix(posteriors * (letter_counts > 0)[:, None]),
            "letters": letter_counts,
        }

    scored_df = map_batches(
        df,
        score_batch,
        "by_text ARRAY<DOUBLE>, letters BIGINT",
        keep=["id", "host", "declared"],
    )
    site = coalesce(regexp_substr("host", lit(_REGISTERED_DOMAIN_PATTERN)), "host")
    # 1-based index of the declared language; 0 means a language that is not in the model.
    declared_index = array_position(lit(list(model.languages)), col("declared")).cast(
        "int"
    )
    return scored_df.withColumns(
        {
            "site": site,
            "suffix": substring_index("host", ".", -1),
            "claim": declared_index,
        }
    )


def _sum_elementwise(column: str, length: int) -> Column:
    return array(*(F.sum(col(column)[index]) for index in range(length)))


def _normalize_array(values: Column) -> Column:
    """Divide each element by the array's sum. The outer `transform` binds the sum so it is computed only once."""
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return transform(
        array(total),
        lambda divisor: transform(values, lambda x: try_divide(x, divisor)),
    )[0]


def _with_host_priors(
    scored_df: DataFrame,
    languages: Sequence[str],
    corpus_prior: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Add a leave-one-out `prior` column. A row's own text is excluded because the posterior already counts it."""
    num_languages = len(languages)
    with_host_df = scored_df.filter(col("host").isNotNull())
    host_sums = materialize(
        with_host_df.groupBy("suffix", "site", "host").agg(
            _sum_elementwise("by_text", num_languages).alias("in_host")
        )
    )
    level_sums = host_sums
    for level in ("site", "suffix"):
        level_sums = lookup_join(
            level_sums,
            host_sums.groupBy(level).agg(
                _sum_elementwise("in_host", num_languages).alias(f"in_{level}")
            ),
            [level],
        )
    df = lookup_join(
        with_host_df, level_sums.drop("site", "suffix"), ["host"]
    ).unionByName(scored_df.filter(col("host").isNull()), allowMissingColumns=True)

    prior = lit(corpus_prior.tolist())
    for index, language in enumerate(languages):
        if language in TLDS_BY_LANGUAGE:
            country_prior = lit(
                ((corpus_prior + np.eye(num_languages)[index]) / 2).tolist()
            )
            prior = when(
                col("suffix").isin(*TLDS_BY_LANGUAGE[language]), country_prior
            ).otherwise(prior)
    df = df.withColumn("prior", prior)
    for level in ("in_suffix", "in_site", "in_host"):
        leave_one_out = zip_with(
            level, "by_text", lambda total, own: greatest(total - own, lit(0.0))
        )
        smoothed = _normalize_array(
            zip_with(
                leave_one_out,
                "prior",
                lambda observed, expected: observed + smoothing * expected,
            )
        )
        df = df.withColumn("prior", coalesce(smoothed, "prior"))
    return df


def identify_languages(
    texts: DataFrame,
    model: LanguageModel,
    *,
    ids: Sequence[str] = ("doc_id",),
    smoothing: float = 5.0,
) -> DataFrame:
    """Identify the language of each row of `texts` (the `ids` columns, `text`, `host` and a `declared` language tag).

    Returns one row per input row, even for null or duplicate IDs, with the `ids`, `language`, its posterior
    `confidence`, `text_language` (from the text alone), `declared` and `host`. `smoothing` is a pseudo-count: the
    number of texts at which a level of the hierarchy has the same weight as its parent level.

    A null host or declared language contributes no evidence. Null texts and texts without letters are `und` with
    confidence 0. Texts that match no language in the model are also `und`. Ties are broken by model language order.
    """
    primary_subtag = regexp_substr(lower("declared"), lit("[a-z]+"))
    input_df = texts.select(
        struct(*ids).alias("id"),
        col("text").cast("binary"),
        "host",
        primary_subtag.alias("declared"),
    )
    scored_df = materialize(_score_text_languages(input_df, model))

    # Confusion matrix with one row per declared language. The pseudo-counts assume declarations are about 90% correct.
    num_languages = len(model.languages)
    confusion = np.full(
        (num_languages + 1, num_languages), 1 / num_languages
    ) + 9 * np.eye(num_languages + 1, num_languages, -1)
    corpus_counts = np.ones(num_languages)
    for declared_index, posterior_sums in (
        scored_df.groupBy("claim")
        .agg(_sum_elementwise("by_text", num_languages))
        .collect()
    ):
        corpus_counts += posterior_sums
        if declared_index is not None:
            confusion[declared_index] += posterior_sums
    likelihood_matrix = from_json(
        lit(str((confusion / confusion.sum(axis=0)).tolist())), "ARRAY<ARRAY<DOUBLE>>"
    )
    declared_likelihood = coalesce(
        likelihood_matrix[col("claim")], lit([1.0] * num_languages)
    )

    def multiply_arrays(left: Column | str, right: Column | str) -> Column:
        return zip_with(left, right, lambda a, b: a * b)

    def argmax_language(column: str) -> Column:
        top_language = get(
            lit(list(model.languages)),
            array_position(column, array_max(column)).cast("int") - 1,
        )
        return when(col("letters") > 0, top_language).otherwise(UNDETERMINED)

    with_priors_df = _with_host_priors(
        scored_df, model.languages, corpus_counts / corpus_counts.sum(), smoothing
    )
    return with_priors_df.withColumn(
        "posterior",
        _normalize_array(
            multiply_arrays(multiply_arrays("by_text", declared_likelihood), "prior")
        ),
    ).select(
        "id.*",
        argmax_language("posterior").alias("language"),
        F.round(coalesce(array_max("posterior"), lit(0.0)), 9).alias("confidence"),
        argmax_language("by_text").alias("text_language"),
        "declared",
        "host",
    )
