"""Shared utilities for the model jobs: feature engineering, training, and persisting models with their results."""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    lit,
    log2,
    right,
    try_add,
    when,
)

from trialmart import views
from trialmart.analytics.extracts import build_trial_facts
from trialmart.sources.scratch import materialize, materialize_with_metric
from trialmart.sources.store import Draft
from trialmart.sources.tables import Tables

log = logging.getLogger(__name__)

TRAINING = "training"
HOLDOUT = "holdout"
ACTIVE = "active"

# Feature hashing keeps the model size fixed without dropping any categorical values or words.
NUM_HASHED_FEATURES = 2**16

# Cumulative encoding: a trial gets one feature per site count threshold it reaches, so similar sizes share features.
_SITE_COUNT_THRESHOLDS = (1, 2, 3, 4, 6, 8, 12, 16, 32, 64)

# L2 penalty relative to the summed loss. It shrinks rare features strongly and barely affects common ones.
_L2_PENALTY = 20.0


@dataclass(frozen=True)
class ModelRun:
    """A single run of a model job. Its results, model and metrics are committed together under its name."""

    name: str
    draft: Draft

    def save_and_reload(self, model: PipelineModel) -> PipelineModel:
        """Save and reload the model, so that predictions come from the persisted copy."""
        path = self.draft.new_folder(f"{self.name}_model")
        model.save(path)
        return PipelineModel.load(path)

    def write(self, results: DataFrame) -> DataFrame:
        """Materialize the results, stage them in the draft, and return the materialized copy for evaluation."""
        materialized = materialize(results)
        self.draft.replace(self.name, materialized)
        return materialized

    def commit(self, **metrics: float | None) -> DataFrame:
        """Commit the run with its holdout metrics under the metadata key `<name>_quality`, and return its results."""
        self.draft.marks[f"{self.name}_quality"] = metrics
        log.info(
            "%s: %s",
            self.name,
            ", ".join(f"{metric}={value}" for metric, value in metrics.items()),
        )
        return self.draft.commit().read(self.name)


def build_weighted_k_means(cluster_count: int, seed: int) -> KMeans:
    """Build a k-means estimator for deduplicated `features`, weighted by the `count` column."""
    # The block solver fails when initialization finds fewer distinct points than clusters.
    return KMeans(
        k=cluster_count,
        weightCol="count",
        seed=seed,
        maxIter=30,
        tol=0.002,
        solver="row",
    )


def log2_bucket(count_col: Column | str) -> Column:
    """Bucket a count by its bit length, so that each doubling is a separate category."""
    return ceil(log2(try_add(count_col, lit(1))))


def build_trial_examples(
    tables: Tables, label: Column, **extra_features: Column
) -> DataFrame:
    """Materialize `(nct_id, trial_set, label, traits)` rows for the labelled and active trials.

    Labelled trials whose id ends in 0 or 1 are held out. `traits` holds feature tokens such as `phase=PHASE2` or
    `sites>=4`; a null value is its own category. The start date is excluded to avoid censoring bias: recent
    trials only have a label if they ended early, which would bias the predictions for active trials.
    """
    features = {
        "phase": col("phase"),
        "study_type": col("study_type"),
        "intervention": col("primary_intervention_type"),
        "lead": col("lead_id"),
        "lead_class": col("lead_class"),
        "collaborators": log2_bucket("collaborator_count"),
        **extra_features,
    }
    feature_tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    feature_tokens += [
        when(col("site_count") >= threshold, f"sites>={threshold}")
        for threshold in _SITE_COUNT_THRESHOLDS
    ]
    labelled_split = when(right("nct_id", lit(1)).isin("0", "1"), HOLDOUT).otherwise(
        TRAINING
    )
    examples = build_trial_facts(tables).select(
        "nct_id",
        when(label.isNotNull(), labelled_split)
        .when(views.is_active(), ACTIVE)
        .alias("trial_set"),
        label.alias("label"),
        array_compact(array(*feature_tokens)).alias("traits"),
    )
    return materialize(examples.filter(col("trial_set").isNotNull()))


def fit_linear_model(
    train_df: DataFrame,
    estimator_cls: type[LogisticRegression | LinearRegression],
    prior: list[float],
) -> PipelineModel:
    """Fit an L2-regularized regression on `(target, traits)` rows. All features are kept; rare ones shrink the most.

    Each value in `prior` is added as a pseudo-observation, as in Laplace smoothing. These are negligible on large
    datasets, but keep the fit well defined when the training set is small, empty or has only one outcome.
    """
    pseudo_observations = train_df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(prior)).alias("target"),
        array().cast("array<string>").alias("traits"),
    )
    # Trials with identical features affect the fit only through their count and mean target or class. Pre-aggregate
    # them so that the solver iterates over weighted groups instead of individual trials.
    group_keys = (
        ["traits", col("target").alias("class")]
        if estimator_cls is LogisticRegression
        else ["traits"]
    )
    grouped = train_df.unionByName(pseudo_observations).groupBy(*group_keys)
    weighted_examples, trial_count = materialize_with_metric(
        grouped.agg(avg("target").alias("label"), count("*").alias("trials")),
        F.sum("trials"),
    )
    encoder = HashingTF(
        inputCol="traits",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    estimator = estimator_cls(
        weightCol="trials",
        regParam=_L2_PENALTY / trial_count,
        standardization=False,
        maxIter=25,
    )
    return PipelineModel([encoder, estimator.fit(encoder.transform(weighted_examples))])
