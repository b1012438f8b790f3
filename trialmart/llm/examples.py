"""Size-limited samples of labelled texts for training the classifiers."""

from collections import defaultdict
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    nvl,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from trialmart.sources.scratch import materialize

MAX_CLASSES = 256


class TrainingExamples(NamedTuple):
    """Untruncated UTF-8 texts with their labels and sample weights (labelled documents represented per text)."""

    texts: list[bytes | None]
    labels: list[Any]
    weights: np.ndarray


def _stratified_sample(
    candidates_df: DataFrame, class_sizes: dict[Any, int], count: int
) -> list[Row]:
    """Return the `count` rows with the lowest `draw`, scaled by class size to roughly balance the classes."""
    class_size_map = create_map(
        *(lit(value) for entry in class_sizes.items() for value in entry)
    )
    scaled_draw = col("draw") * class_size_map[col("label")]
    return (
        candidates_df.where(scaled_draw < 2 * count + 50)
        .orderBy(scaled_draw, "doc_id")
        .take(count)
    )


def _filter_by_ids(df: DataFrame, ids: list) -> DataFrame:
    """Filter to the sampled ids. There are at most `max_rows` of them, so they can be broadcast."""
    id_table = pa.table(
        {"doc_id": pa.array(ids, to_arrow_type(df.schema["doc_id"].dataType))}
    )
    return df.join(
        broadcast(df.sparkSession.createDataFrame(id_table)), "doc_id", "left_semi"
    )


def _get_longest_text_per_doc(docs_df: DataFrame) -> DataFrame:
    size_and_text = struct(
        nvl(octet_length("text"), lit(0)).alias("size"),
        col("text").cast("binary").alias("text"),
    )
    return (
        docs_df.groupBy("doc_id")
        .agg(F.max(size_and_text).alias("longest"))
        .select("doc_id", "longest.*")
    )


def sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> TrainingExamples:
    """Sample at most `max_rows` texts totalling at most `max_bytes`, with an equal budget for each label.

    `docs_df` has `doc_id` and `text`, and `labels_df` has `doc_id` and `label`. Rows with a null id or label are
    skipped, as are texts that exceed their label's byte budget. Duplicate ids are deduplicated to the highest label
    and the longest text. Sampling needs only the ids, so the corpus text is scanned once.
    """
    unique_labels_df = (
        labels_df.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    random_value = xxhash64(lit(seed), "doc_id") / 2.0**64 + 0.5
    candidates_df = materialize(
        docs_df.select("doc_id")
        .distinct()
        .join(unique_labels_df, "doc_id")
        .withColumn("draw", random_value)
    )
    class_sizes = dict(candidates_df.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"expected at most {MAX_CLASSES} different labels")
    if not class_sizes:
        return TrainingExamples([], [], np.zeros(0))

    sampled_rows = _stratified_sample(candidates_df, class_sizes, max_rows)
    sampled_texts_df = materialize(
        _get_longest_text_per_doc(
            _filter_by_ids(docs_df, [row.doc_id for row in sampled_rows])
        )
    )
    size_by_id = dict(sampled_texts_df.select("doc_id", "size").collect())
    label_by_id = {}
    count_by_label = defaultdict(int)
    bytes_by_label = defaultdict(int)
    for row in sampled_rows:
        if bytes_by_label[row.label] + size_by_id[row.doc_id] <= max_bytes // len(
            class_sizes
        ):
            label_by_id[row.doc_id] = row.label
            count_by_label[row.label] += 1
            bytes_by_label[row.label] += size_by_id[row.doc_id]

    text_table = (
        _filter_by_ids(sampled_texts_df, list(label_by_id)).toArrow().sort_by("doc_id")
    )
    selected_labels = [
        label_by_id[doc_id] for doc_id in text_table["doc_id"].to_pylist()
    ]
    weights = np.array(
        [class_sizes[label] / count_by_label[label] for label in selected_labels]
    )
    return TrainingExamples(text_table["text"].to_pylist(), selected_labels, weights)
