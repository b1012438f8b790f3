"""Extract topics from the free-text stop reasons of trials.

A reason is a sentence or two about one cause, too short for a mixture model such as LDA. Reasons are
instead clustered as hashed TF-IDF vectors of all their terms, and each topic is labelled with its top-weighted terms.
"""

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    lit,
    log,
    nvl,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    when,
)

from trialmart import views
from trialmart.codes import STOPPED_STATUSES
from trialmart.functions.lists import coalesce_empty
from trialmart.functions.text import lower_words
from trialmart.models.training import NUM_HASHED_FEATURES, build_weighted_k_means
from trialmart.operators.joins import lookup_join
from trialmart.operators.rows import top_n_per_key, with_column_evaluated_once
from trialmart.sources.scratch import materialize, materialize_with_metric
from trialmart.sources.store import Store
from trialmart.sources.tables import Tables

# Word stems for the common causes of an early stop. Topics can share a cause without sharing any terms
# ("slow accrual", "recruitment fell behind"). The stems only map topics to themes and do not affect clustering.
THEME_STEMS = {
    "accrual": ("accru", "enrol", "recruit", "participant"),
    "funding": ("fund", "financ", "budget", "grant"),
    "safety": ("safety", "toxic", "adverse", "death", "risk"),
    "efficacy": ("efficacy", "futil", "response", "benefit", "endpoint"),
    "business": ("business", "strateg", "portfolio", "merger", "priorit"),
    "supply": ("suppl", "manufactur", "shortage"),
    "staffing": ("investigator", "staff", "personnel"),
}
OTHER_THEME = "other"
NOT_STATED = "not stated"

# Upweight the first clause: it usually states the cause, while the rest is consequences and boilerplate.
_FIRST_CLAUSE_PATTERN = r"[\p{L}\p{Nd}][^.,;(\\\n]*"
_FIRST_CLAUSE_BONUS = 3
_WORDS_PER_LABEL = 3


def _extract_terms(reason: Column) -> Column:
    """Tokenize a reason into distinct terms without stop words, repeating first-clause terms to upweight them."""
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )

    def tokenize(text: Column) -> Column:
        return sort_array(array_except(lower_words(text), stop_words))

    first_clause_terms = tokenize(regexp_extract(reason, _FIRST_CLAUSE_PATTERN, 0))
    return coalesce_empty(
        concat(
            tokenize(reason),
            flatten(array_repeat(first_clause_terms, _FIRST_CLAUSE_BONUS)),
        )
    )


def _fit_topic_model(
    documents: DataFrame, topic_count: int, seed: int
) -> PipelineModel:
    stages = [
        HashingTF(
            inputCol="terms", outputCol="frequencies", numFeatures=NUM_HASHED_FEATURES
        ),
        IDF(inputCol="frequencies", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        build_weighted_k_means(topic_count, seed).setPredictionCol("topic_id"),
    ]
    return Pipeline(stages=stages).fit(documents)


def _label_topics(
    assignments: DataFrame, document_count: int, themes: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Derive each topic's label and theme from the terms with at least half of its maximum TF-IDF weight."""
    doc_frequencies = (
        assignments.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    term_frequencies = (
        assignments.withColumn("term", explode("terms"))
        .groupBy("topic_id", "term")
        .agg(F.sum("count").alias("uses"))
    )
    tf_idf = col("uses") * log((document_count + 1) / (col("count") + 1))
    term_weights = materialize(
        term_frequencies.join(doc_frequencies, "term").select(
            "topic_id", "term", tf_idf.alias("weight")
        )
    )
    max_weights = term_weights.groupBy("topic_id").agg(
        F.max("weight").alias("heaviest")
    )
    keywords = lookup_join(term_weights, max_weights, ["topic_id"]).filter(
        "weight >= heaviest / 2"
    )

    top_terms = top_n_per_key(
        keywords, ["topic_id"], [desc("weight"), "term"], _WORDS_PER_LABEL, "place"
    )
    label = array_join(
        sort_array(collect_list(struct("place", "term")))["term"], " "
    ).alias("topic_label")
    theme_matches = [
        when(col("term").startswith(stem), theme)
        for theme, stems in themes.items()
        for stem in stems
    ]
    tagged_keywords = keywords.withColumn(
        "mark", coalesce(*theme_matches, lit(None).cast("string"))
    )
    theme = nvl(
        expr("min_by(mark, struct(mark IS NULL, -weight, term))"), lit(OTHER_THEME)
    ).alias("theme")
    return (
        top_terms.groupBy("topic_id")
        .agg(label)
        .join(tagged_keywords.groupBy("topic_id").agg(theme), "topic_id")
    )


def assign_stop_reason_topics(
    tables: Tables,
    store: Store,
    topic_count: int = 24,
    seed: int = 1,
    themes: Mapping[str, tuple[str, ...]] = THEME_STEMS,
) -> DataFrame:
    """Return each stopped trial with its `topic_id`, topic label and broader `theme`.

    Topics and labels are learned only from the stop reasons. `themes` maps each theme to its word stems; topics
    with no match get 'other'. A trial whose reason has no content words gets a null topic and the theme 'not stated'.
    Also writes a `topics` table to the store, with the trial count per topic.
    """
    stopped_trials = tables.trials.filter(views.has_status(*STOPPED_STATUSES)).select(
        "nct_id", "overall_status", "why_stopped"
    )
    # Many trials have identical reasons, so deduplicate them and use the count as the sample weight.
    documents, document_count = materialize_with_metric(
        with_column_evaluated_once(
            stopped_trials.groupBy("why_stopped").count(),
            "terms",
            _extract_terms(col("why_stopped")),
        ).filter(size("terms") > 0),
        count("*"),
    )
    if document_count:
        clustered = _fit_topic_model(documents, topic_count, seed).transform(documents)
    else:
        clustered = documents.withColumn("topic_id", lit(0))
    assignments = materialize(clustered.select(*documents.columns, "topic_id"))
    labelled_reasons = lookup_join(
        assignments.drop("count", "terms"),
        _label_topics(assignments, document_count, themes),
        ["topic_id"],
    )

    draft = store.draft()
    labelled_trials = lookup_join(
        stopped_trials, labelled_reasons, ["why_stopped"], "left"
    ).fillna({"theme": NOT_STATED})
    trial_topics = materialize(labelled_trials)
    draft.replace("trial_topics", trial_topics)
    draft.replace(
        "topics",
        trial_topics.groupBy("theme", "topic_id", "topic_label").agg(
            count("*").alias("trial_count")
        ),
    )
    return draft.commit().read("trial_topics")
