import random

import numpy as np
import pytest

from tests.builders import make_df
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_paragraph,
    with_conflicting_columns,
)
from trialmart.llm import queries
from trialmart.llm.language import (
    extract_document_features,
    fit_language_model,
    identify_languages,
    extract_page_features,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
EVIDENCE_SCHEMA = "doc_id BIGINT, text STRING, host STRING, declared STRING"
# This syllable occurs in all three synthetic languages.
AMBIGUOUS_TEXT = "an"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, make_paragraph(rng, 20, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    return fit_language_model(
        documents(
            spark,
            [*rows, rows[0], (None, "x", "en"), (100, None, "de"), (101, "zzz", None)],
        )
    )


def test_extracts_text_host_and_declared_language_from_pages(spark):
    # Synthetic pages.
    rows = [
        (
            1,
            "HTTPS://me:x@WWW.Example.de.:80/a",
            "<HTML class=a xml:lang='de-AT'><script>a<b</script>x<!-- <p> -->",
        ),
        (
            2,
            "//example.org?a=b",
            '<meta content="fr" http-equiv="Content-Language"><nav>menu</nav>1 < 2 &amp; y',
        ),
        (3, "no address", None),
    ]
    features = extract_page_features(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    ).collect()
    assert [
        (row.text and row.text.split(), row.host, row.declared) for row in features
    ] == [
        (["x"], "www.example.de", "de"),
        (["1", "<", "2", "y"], "example.org", "fr"),
        (None, None, None),
    ]


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model, like_a_cluster
):
    rng = random.Random(1)
    lang_by_host = {
        "www.one.example": "de",
        "fr.one.example": "fr",
        "shop.one.example": "de",
        "a.two.test": "fr",
    }
    lang_by_host |= {f"site{i}.invalid": "en" for i in range(6)}
    background = [
        (make_paragraph(rng, 5, lang), host, lang)
        for host, lang in lang_by_host.items()
        for _ in range(30)
    ]
    cases = [
        ((AMBIGUOUS_TEXT, None, None), "en"),
        ((AMBIGUOUS_TEXT, None, "fr-CA"), "fr"),
        ((AMBIGUOUS_TEXT, "fr.one.example", None), "fr"),
        ((AMBIGUOUS_TEXT, "new.one.example", None), "de"),
        ((AMBIGUOUS_TEXT, "unseen.test", None), "fr"),
        ((AMBIGUOUS_TEXT, "example.at", None), "de"),
        ((make_paragraph(rng, 5, "fr"), "www.one.example", "de"), "fr"),
        ((make_paragraph(rng, 5, "de"), None, "tlh"), "de"),
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([case for case, _ in cases] + background)
    ]
    features_df = make_df(spark, EVIDENCE_SCHEMA, rows)
    predictions = sorted(
        identify_languages(with_conflicting_columns(features_df), model).collect()
    )
    assert [row.language for row in predictions] == [lang for _, lang in cases] + [
        row[2] for row in background
    ]
    assert len({row.text_language for row in predictions[:6]}) == 1
    assert predictions[0].confidence < 0.9 < predictions[-1].confidence


def test_posteriors_match_reference(spark, model, like_a_cluster):
    rng = random.Random(4)
    num_languages = len(model.languages)
    hosts = [None, "a.one.test", "b.one.test", "two.test", "a.three.de"]
    tags = [None, "en", "de", "fr", "tlh"]
    texts = [
        rng.choice(
            [
                AMBIGUOUS_TEXT,
                "er an",
                *(make_paragraph(rng, 1, lang)[:7] for lang in SYLLABLES),
            ]
        )
        for _ in range(80)
    ]
    rows = [
        (doc_id, text, rng.choice(hosts), rng.choice(tags))
        for doc_id, text in enumerate(texts)
    ]
    text_posteriors, _ = model.posteriors([text.encode() for text in texts])

    def sum_posteriors(predicate):
        return sum(
            (text_posteriors[row[0]] for row in rows if predicate(row)),
            np.zeros(num_languages),
        )

    def smoothed_tag_counts(tag):
        return (
            1 / num_languages
            + 9 * (np.array(model.languages) == tag)
            + sum_posteriors(lambda row: row[3] == tag)
        )

    expected = []
    for doc_id, _, host, tag in rows:
        prior = (1 + text_posteriors.sum(axis=0)) / (num_languages + len(rows))
        if host and host.endswith(".de"):
            prior = (prior + (np.array(model.languages) == "de")) / 2
        for depth in (1, 2, 3) if host else ():
            host_suffix = host.split(".")[-depth:]
            peer_counts = sum_posteriors(
                lambda row: row[0] != doc_id
                and row[2]
                and row[2].split(".")[-depth:] == host_suffix
            )
            prior = (peer_counts + 5 * prior) / (peer_counts.sum() + 5)
        joint = (
            text_posteriors[doc_id]
            * prior
            * (
                smoothed_tag_counts(tag)
                / sum(map(smoothed_tag_counts, [*model.languages, "tlh"]))
                if tag
                else 1
            )
        )
        expected.append(
            (model.languages[joint.argmax()], pytest.approx(joint.max() / joint.sum()))
        )

    predictions = identify_languages(
        make_df(spark, EVIDENCE_SCHEMA, rows), model
    ).orderBy("doc_id")
    assert predictions.select("language", "confidence").collect() == expected


def test_breaks_ties_by_language_sort_order(spark):
    tied_model = fit_language_model(
        documents(spark, [(1, "an er an", "xx"), (2, "an er an", "aa")])
    )
    prediction = identify_languages(
        make_df(spark, EVIDENCE_SCHEMA, [(1, "an er an er an er")]), tied_model
    ).first()
    assert (prediction.language, prediction.confidence) == ("aa", pytest.approx(0.5))


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    mostly_french = (
        f"{make_paragraph(rng, 3000, 'de')} {make_paragraph(rng, 9000, 'fr')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?"),
        (4, "совсем другой язык"),
        (5, mostly_french),
        (None, "eau é que"),
    ]
    predictions = (
        identify_languages(
            extract_document_features(documents(spark, rows + rows[-1:])), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.language, round(row.confidence)) for row in predictions] == [
        *[("fr", 1)] * 2,
        *[("und", 0)] * 3,
        ("und", 1),
        ("fr", 1),
    ]


def test_handles_empty_input(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert (
        identify_languages(
            extract_document_features(documents(spark, [])), empty_model
        ).collect()
        == []
    )
    assert (
        identify_languages(
            extract_document_features(documents(spark, [(1, "an")])), empty_model
        )
        .first()
        .language
        == "und"
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    held_out_docs = docs.filter(queries.held_out())
    predictions = identify_languages(
        extract_document_features(held_out_docs),
        fit_language_model(docs.filter(~queries.held_out())),
    )
    labeled_predictions = predictions.join(held_out_docs, "doc_id").collect()
    assert sum(row.language == row.lang for row in labeled_predictions) >= 0.97 * len(
        labeled_predictions
    )


def test_query_covers_all_pages_and_documents(spark, small_dir):
    rows = queries.text_languages(spark, small_dir).collect()
    pages = [row for row in rows if row.page_id is not None]
    assert len(pages) == queries.read_table(spark, small_dir, "pages").count()
    assert (
        len(rows) - len(pages)
        == queries.read_table(spark, small_dir, "documents").count()
    )
    assert sum(row.language == row.declared for row in pages) >= 0.9 * len(pages)
