"""Queries that run the operators with production settings on a directory of corpus tables.

Unlike the operators, these queries apply any `WORKER_SETTINGS` that are not already set on the session.
"""

import os
from collections.abc import Callable
from dataclasses import replace
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, nvl, octet_length, when

from trialmart.llm import (
    fill_in_middle,
    filter_audit,
    language,
    licenses,
    mixing,
    multi_index,
    packing,
    quotations,
    sharding,
    simhash,
    token_records,
    toxicity,
)
from trialmart.llm.product_quantization import find_similar_embeddings
from trialmart.llm.tokens import Encoder
from trialmart.session import WORKER_SETTINGS, apply_default_settings
from trialmart.sources.scratch import resolve_output_folder

SEQUENCE_TOKENS = 2048
SHARDS = 8
INFILLING = fill_in_middle.Infilling(unit="lines", percent=100, spm_percent=50, seed=7)
RECORD_VOCABULARY = "byte_bpe_50k.json"
RECORD_END_ID = 2

# Unlisted sources default to the "web" domain.
SOURCES_BY_DOMAIN = {
    "wikis": ("src1", "src2"),
    "books": ("src3", "src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
    "forums": ("src10", "src11", "src12"),
}
TRAINING_MIXTURE = mixing.Mixture(
    levels=(
        mixing.Level(
            "domain",
            {"web": 0.4, "books": 0.2, "wikis": 0.15, "news": 0.15, "forums": 0.1},
        ),
        mixing.Level(
            "lang", {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}, other=0.05
        ),
        mixing.Level("source"),
    ),
    share=1.0,
    max_epochs=3,
)
# Same weights, but each document is sampled at most once.
SINGLE_EPOCH_MIXTURE = replace(TRAINING_MIXTURE, share=0.8, max_epochs=1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings`, `pages` or `conversations`."""
    return apply_default_settings(spark, WORKER_SETTINGS).read.parquet(
        f"{data_dir}/{name}.parquet"
    )


def sql_definition(query: Callable[..., DataFrame]) -> str | None:
    """Return the equivalent DuckDB SQL for a query in this module, if any. It expects views named after the tables."""
    path = resources.files(__package__) / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def domain_of_source() -> Column:
    """Map the `source` column to its domain using `SOURCES_BY_DOMAIN`."""
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in SOURCES_BY_DOMAIN.items()
    ]
    return coalesce(*domain_cases, lit("web"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = multi_index.build_multi_index(embeddings)
    return multi_index.search_multi_index(
        index, embeddings.filter("vec_id % 20 = 0"), k=20
    ).rows


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, training on the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "offences"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the placement of each piece."""
    return packing.pack_documents(
        read_table(spark, data_dir, "documents"), Encoder(), capacity=SEQUENCE_TOKENS
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences that each document matches or contains, and their strictest terms."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def conversation_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct chats from the quotations between each conversation's turns, with the quoted text removed."""
    messages = read_table(spark, data_dir, "conversations").selectExpr(
        "conv_id", "turn", "role", "text"
    )
    return quotations.format_chats(
        quotations.link_replies(messages.toDF("channel", "sent", "role", "text"))
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page (`page_id`) and document (`doc_id`), using a document's source as its host."""
    docs = read_table(spark, data_dir, "documents")
    features = language.extract_page_features(
        read_table(spark, data_dir, "pages")
    ).unionByName(language.extract_document_features(docs), allowMissingColumns=True)
    return language.identify_languages(
        features, language.fit_language_model(docs), ids=["page_id", "doc_id"]
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count at cosine similarity >= 0.9, its connected component and its keep flag."""
    return find_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to the target weights for up to three epochs, with the corpus word count as the budget."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "domain", domain_of_source()
    )
    return mixing.mix_sources(docs, TRAINING_MIXTURE)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of eight shards with equal row counts, listing each document's position, size and checksum."""
    text = nvl("text", lit(""))
    manifest_columns = [
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    ]
    sharded = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS, carry=manifest_columns
    )
    sharding_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", sharding_strategy, "shard", "slot", grown_shard
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report kept, removed and loss metrics per source at each step of every ordering of five cleaning filters."""
    filters = {
        "A": filter_audit.too_short(min_words=200),
        "B": filter_audit.repetitive(min_distinct_percent=50),
        "C": filter_audit.shouting(max_capital_percent=2),
        "D": filter_audit.matching("[#$%&*|]"),
        "E": filter_audit.exact_duplicate(),
    }
    labels = read_table(spark, data_dir, "labels")
    loss_subsets = {
        "good_lost": labels.filter("quality = 1"),
        "toxic_lost": labels.filter("toxic = 1"),
    }
    failures = filter_audit.find_failures(
        read_table(spark, data_dir, "documents"), filters
    )
    return filter_audit.audit_filters(failures, loss_subsets, separator="")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and layout, with digests of the example and its round trip."""
    return fill_in_middle.compute_round_trip_digests(
        read_table(spark, data_dir, "documents"), INFILLING
    )


def binary_token_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token ids of all documents as binary records, then read back the metadata of each record."""
    docs = read_table(spark, data_dir, "documents")
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], RECORD_VOCABULARY))
    output_dir = token_records.write_token_records(
        docs, encoder, resolve_output_folder(spark, output), end_id=RECORD_END_ID
    )
    return token_records.read_token_records(spark, output_dir, with_ids=False)
