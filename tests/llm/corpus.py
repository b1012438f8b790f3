"""Builders for small test corpora. All text is synthetic, generated from meaningless syllables."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
SYLLABLES = {
    "en": "th ing wh ly ea ou sh an er".split(),
    "de": "sch ung keit ü ge ver ich an er".split(),
    "fr": "eau é que oi ç ment è an er".split(),
}
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "assessment bits bucket budget claim component_id conversation copies declared depth digest domain draw epoch"
    " fingerprint first host id identity label language length level lines list message_no node number offset piece"
    " position rank repeat row score sequence_id shard side size slot start tokens vector _place _slice"
    " bit bitmap block buffers evidence file form id_text marked n origin part pieces prefix row_id text_hash"
).split()


def make_sentence(rng: random.Random, lang: str = "en", num_words: int = 9) -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def make_paragraph(rng: random.Random, num_sentences: int, lang: str = "en") -> str:
    return " ".join(make_sentence(rng, lang) for _ in range(num_sentences))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in INTERNAL_COLUMN_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from leading column values, adding extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])
    )


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted((find(left), find(right)))
        parents[high] = low
    return {node: find(node) for node in parents}
