"""Predict trial termination risk and duration, and evaluate both models on a holdout set."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    exp,
    greatest,
    lit,
    log,
    when,
)

from trialmart import views
from trialmart.codes import COMPLETED, TERMINATED
from trialmart.models import training
from trialmart.models.training import HOLDOUT, TRAINING, ModelRun
from trialmart.sources.store import Store
from trialmart.sources.tables import Tables

# Prior durations of two and four years, added to the training data as pseudo-observations.
_PRIOR_DAYS = (730, 1461)


def _fit_and_predict(
    examples: DataFrame,
    estimator_cls: type,
    target: Column,
    prior: list[float],
    run: ModelRun,
) -> DataFrame:
    """Fit a linear model on the training set and score the remaining trials."""
    is_training = col("trial_set") == TRAINING
    train_df = examples.filter(is_training).select(target.alias("target"), "traits")
    model = training.fit_linear_model(train_df, estimator_cls, prior)
    return run.save_and_reload(model).transform(examples.filter(~is_training))


def termination_risk(tables: Tables, store: Store) -> DataFrame:
    """Predict the probability that each holdout or active trial is terminated rather than completed.

    Enrollment is excluded to avoid target leakage: terminated trials report the low enrollment they actually reached.
    """
    is_terminated = when(
        views.has_status(COMPLETED, TERMINATED), views.has_status(TERMINATED)
    )
    examples = training.build_trial_examples(tables, is_terminated)
    run = ModelRun("termination_risk", store.draft())
    scored = _fit_and_predict(
        examples, LogisticRegression, col("label").cast("double"), [0.0, 1.0], run
    )
    risk = F.round(vector_to_array("probability")[1], 6).alias("risk")
    risks = run.write(
        scored.select("nct_id", "trial_set", col("label").alias("was_terminated"), risk)
    )

    holdout_df = risks.filter(col("trial_set") == HOLDOUT).withColumn(
        "label", col("was_terminated").cast("double")
    )
    trial_count, class_count = holdout_df.agg(
        count("*"), count_distinct("label")
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(holdout_df)
        if class_count == 2
        else None
    )
    return run.commit(held_out_trials=trial_count, area_under_roc=auc)


def duration_forecast(tables: Tables, store: Store) -> DataFrame:
    """Predict the number of days from start to completion for each holdout or active trial.

    The model is fitted on log duration. This keeps forecasts positive and targets the median,
    which minimises the absolute error on this heavily skewed distribution.
    """
    duration_days = when(
        views.has_status(COMPLETED) & views.has_positive_duration(),
        views.duration_days(),
    )
    examples = training.build_trial_examples(
        tables, duration_days, enrollment=training.log2_bucket("enrollment_count")
    )
    run = ModelRun("duration_forecast", store.draft())
    scored = _fit_and_predict(
        examples, LinearRegression, log("label"), list(map(math.log, _PRIOR_DAYS)), run
    )
    predicted_days = greatest(F.round(exp("prediction"), 3), lit(1.0)).alias(
        "predicted_days"
    )
    forecasts = run.write(
        scored.select(
            "nct_id", "trial_set", col("label").alias("actual_days"), predicted_days
        )
    )

    # The exact median keeps one counter per distinct duration, so its memory use is bounded by the date range.
    median = (
        examples.filter(col("trial_set") == TRAINING).agg(F.median("label")).scalar()
    )
    metrics = (
        forecasts.filter(col("trial_set") == HOLDOUT)
        .withColumn("median", median)
        .agg(
            count("*").alias("held_out_trials"),
            avg(F.abs(col("actual_days") - col("predicted_days"))).alias(
                "mean_absolute_error"
            ),
            avg(F.abs(col("actual_days") - col("median"))).alias("baseline_error"),
        )
    )
    return run.commit(**metrics.first().asDict())
