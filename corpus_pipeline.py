"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus data directory. Every stage except the
last returns a subset of its input rows and preserves all columns, including extra ones. Empty input gives empty output.

    spark-submit --py-files trialmart.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, xxhash64

from trialmart.llm import language, mixing, packing, simhash, toxicity
from trialmart.llm.queries import (
    SEQUENCE_TOKENS,
    SINGLE_EPOCH_MIXTURE,
    domain_of_source,
    held_out,
    read_table,
)
from trialmart.llm.selection import exclude_doc_ids
from trialmart.llm.tokens import Encoder
from trialmart.session import build_session
from trialmart.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more, using a model trained on `labels`.

    Each row is scored on its own text. Rows with empty text are kept.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(docs, train_labels))


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, including those with no letters or a null ID.

    The model is trained on rows with a non-null `lang`; if there are none, nothing is dropped. A text is also dropped
    when no language is more likely than "undetermined". If a row is dropped, so are all rows with the same ID.
    """
    model = language.fit_language_model(docs)
    if model.languages == (language.UNDETERMINED,):
        return docs
    predictions = language.identify_languages(
        language.extract_document_features(docs), model
    )
    return exclude_doc_ids(
        docs.filter("doc_id IS NOT NULL"),
        predictions.filter(col("language") == language.UNDETERMINED),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash cluster, and only one row if that ID is duplicated.

    All empty texts form one cluster. Rows with a null ID cannot be deduplicated and are dropped.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    clusters = simhash.find_near_duplicates(docs, shingle_words=3, radius=3)
    id_stats = clusters.groupBy("doc_id").agg(
        count("*").alias("rows"), expr("bool_or(doc_id = component_id) AS stays")
    )
    flagged_ids, repeated_id_count = materialize_with_metric(
        id_stats.filter("rows > 1 OR NOT stays"), count_if("stays")
    )
    unique_docs = exclude_doc_ids(docs, flagged_ids)
    if not repeated_id_count:
        return unique_docs
    repeated_docs = docs.join(
        flagged_ids.filter("stays").select("doc_id"), "doc_id", "left_semi"
    ).select(docs["*"])
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("text", "lang", "source"))
    )
    ranked_docs = repeated_docs.select(
        struct("*").alias("row"), row_number.alias("repeat")
    )
    return unique_docs.union(ranked_docs.filter("repeat = 1").select("row.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents up to 80% of the word count, as close to the target weights as possible without repeats.

    Documents that would exceed their source's budget, contain no words or have a null ID are dropped. If a row is
    kept, so are all rows with the same ID. Ties in the seeded sort order are broken by lowest ID.
    """
    samples = mixing.mix_sources(
        docs.withColumn("domain", domain_of_source()), SINGLE_EPOCH_MIXTURE
    )
    excluded_ids = docs.select("doc_id").join(
        samples.filter("tokens_taken = tokens"), "doc_id", "left_anti"
    )
    return exclude_doc_ids(docs.filter("doc_id IS NOT NULL"), excluded_ids)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every document to a training sequence. See `pack_documents` for details."""
    return packing.pack_documents(docs, Encoder(), capacity=SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
