"""Impute a sponsor's class from its name. Reports by class exclude trials whose lead sponsor is unclassified."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, concat, count, lit, substr

from trialmart.functions.text import lower_words
from trialmart.models.training import NUM_HASHED_FEATURES, ModelRun
from trialmart.sources.store import Store
from trialmart.sources.tables import Tables

# L2 penalty relative to the summed loss. Rare words are kept as features, but their coefficients shrink more.
_L2_PENALTY = 0.5


def _fit_classifier(examples: DataFrame, example_count: int) -> PipelineModel:
    stages = [
        StringIndexer(
            inputCol="known_class", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            regParam=_L2_PENALTY / example_count,
            standardization=False,
            maxIter=20,
        ),
    ]
    # Prefix the class names because MLlib rejects empty labels.
    return Pipeline(stages=stages).fit(
        examples.withColumn("known_class", concat(lit("="), "sponsor_class"))
    )


def _predict(model: PipelineModel, sponsors: DataFrame) -> DataFrame:
    indexer, *scoring_stages = model.stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="prefixed_class", labels=indexer.labels
    )
    return (
        PipelineModel([*scoring_stages, label_decoder])
        .transform(sponsors)
        .withColumns(
            {
                "predicted_class": substr("prefixed_class", lit(2)),
                "confidence": F.round(array_max(vector_to_array("probability")), 6),
            }
        )
    )


def impute_classes(tables: Tables, store: Store) -> DataFrame:
    """Predict the most likely class and its probability for each unclassified or holdout sponsor.

    Classified sponsors whose id is divisible by 5 are held out to measure accuracy. If the training set
    is empty, both prediction columns are null.
    """
    sponsors = tables.sponsors.withColumn("words", lower_words("sponsor_name"))
    is_training = col("sponsor_class").isNotNull() & (col("sponsor_id") % 5 != 0)
    train_df = sponsors.filter(is_training)
    scoring_df = sponsors.filter(~is_training)

    run = ModelRun("sponsor_classes", store.draft())
    if example_count := train_df.count():
        scored = _predict(
            run.save_and_reload(_fit_classifier(train_df, example_count)), scoring_df
        )
    else:
        scored = scoring_df.withColumns(
            {
                "predicted_class": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    predictions = run.write(
        scored.select("sponsor_id", "sponsor_class", "predicted_class", "confidence")
    )

    is_correct = (col("predicted_class") == col("sponsor_class")).cast("double")
    metrics = predictions.agg(
        count("sponsor_class").alias("held_out_sponsors"),
        avg(is_correct).alias("accuracy"),
    )
    return run.commit(**metrics.first().asDict())
