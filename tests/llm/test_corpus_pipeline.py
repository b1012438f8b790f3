import random

import pytest

import corpus_pipeline
from tests.builders import make_df
from tests.llm.corpus import SYLLABLES, documents, make_paragraph
from trialmart.sources.scratch import materialize

# A synthetic insult that stands in for toxic content.
TOXIC_SENTENCE = "You blorfus."
TOXIC = set(range(0, 240, 6))
FOREIGN = {300}
EMPTY = {301, 302}
COPIES = {303, 304}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("corpus")
    rows = []
    for doc_id in range(240):
        lang = rng.choice(list(SYLLABLES))
        text = f"{make_paragraph(rng, 4000 if doc_id == 1 else 12, lang)} {TOXIC_SENTENCE * (doc_id in TOXIC)}"
        rows.append(
            (
                doc_id,
                text,
                None if doc_id == 5 else lang,
                rng.choice(["src0", "src1", "src3", None]),
            )
        )
    rows += [
        (300, "совсем другой язык"),
        (301, None),
        (302, ""),
        (303, rows[2][1].replace(" ", "\n")),
    ]
    rows += [(304, f"{rows[1][1]} an"), rows[3], (None, make_paragraph(rng, 5))]
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    labels = make_df(
        spark, "doc_id BIGINT, toxic INT", [(n, int(n in TOXIC)) for n in range(150)]
    )
    labels.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_each_stage_drops_only_expected_rows(spark, corpus_dir):
    docs = original_docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_ids = {row.doc_id for row in docs.collect()}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, FOREIGN | EMPTY | {None}, COPIES]
    ):
        docs, expected_ids = (
            materialize(stage(spark, docs, corpus_dir)),
            expected_ids - dropped_ids,
        )
        assert docs.dtypes == original_docs.dtypes
        assert {row.doc_id for row in docs.collect()} == expected_ids
    assert docs.count() == len(expected_ids)

    mixed_docs = materialize(
        corpus_pipeline.mix_sources(spark, docs.filter("doc_id != 1"), corpus_dir)
    )
    assert mixed_docs.exceptAll(docs).isEmpty()
    assert mixed_docs.count() == pytest.approx(0.8 * len(expected_ids), abs=12)

    def count_words(df):
        return sum(len(row.text.split()) for row in df.collect())

    assert (
        0
        < count_words(corpus_pipeline.mix_sources(spark, docs, corpus_dir))
        <= 0.8 * count_words(docs)
    )


def test_language_filter_keeps_rows_when_corpus_has_no_labels(spark, corpus_dir):
    assert (
        corpus_pipeline.drop_unknown_languages(
            spark, documents(spark, [(1, "an er")]), corpus_dir
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.drop_near_duplicates, [1, 3]),
        (corpus_pipeline.mix_sources, [3, 3]),
        (corpus_pipeline.pack_sequences, [None, 1, 2, 3, 3]),
    ],
)
def test_downstream_stages_handle_null_empty_and_duplicate_rows(
    spark, corpus_dir, stage, expected
):
    docs = documents(
        spark, [(1, None), (2, ""), (3, "an er th"), (3, "an er th"), (None, "ou")]
    )
    assert [
        row.doc_id for row in stage(spark, docs, corpus_dir).orderBy("doc_id").collect()
    ] == expected


def test_run_returns_packed_pieces(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    assert 100 < len({piece.doc_id for piece in pieces}) < 180
    assert max(piece.offset + piece.length for piece in pieces) == 2048


def test_all_stages_handle_empty_input(spark, corpus_dir):
    assert all(
        stage(spark, documents(spark, []), corpus_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
