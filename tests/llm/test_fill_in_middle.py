import hashlib
import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import make_df, collect_sorted, sort_rows
from tests.llm.corpus import documents, make_paragraph, with_conflicting_columns
from trialmart.llm.fill_in_middle import (
    Infilling,
    build_piece_tables,
    make_examples,
    restore_documents,
    compute_round_trip_digests,
)
from trialmart.llm.queries import INFILLING

SETTINGS = [
    INFILLING,
    Infilling(
        "characters",
        percent=70,
        spm_percent=20,
        seed=3,
        sentinels=("«a»", "«mid»", "«z»"),
    ),
]
FRAGMENTS = [
    "\n",
    "\n",
    "\r\n",
    " ",
    "word ",
    "é",
    "👍",
    "<",
    "P>",
    "<S",
    ">",
    "«",
    "\x00",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fim_example(doc_id, text, settings):
    """Build the expected fill-in-the-middle example using plain Python string slicing."""
    text, (p, m, s) = text or "", settings.sentinels
    units = (
        re.findall(r"[^\n]*\n|[^\n]+", text) if settings.unit == "lines" else list(text)
    )
    digest = sha256(f"{settings.seed}:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in (p, m, s))
        or h3 % 100 >= settings.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    form = "spm" if h4 % 100 < settings.spm_percent else "psm"
    context = s + suffix + p + prefix if form == "spm" else p + prefix + s + suffix
    return doc_id, len(units), form, len(prefix), len(middle), context + m + middle


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    edge_cases = [
        (None, "no\nid"),
        (-1, None),
        (-2, ""),
        (-3, "\n"),
        (-4, "a <M> b\nc «mid»"),
        (-5, "a\nb"),
        (-5, "a\nb"),
    ]
    long_doc = (2**62, "\n".join(make_paragraph(rng, 2) for _ in range(5000)))
    return [
        *edge_cases,
        long_doc,
        *(
            (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))))
            for doc_id in range(400)
        ),
    ]


@pytest.mark.parametrize("settings", SETTINGS)
def test_examples_match_reference_and_round_trip(spark, rows, settings):
    docs = documents(spark, rows)
    expected = [reference_fim_example(*row, settings) for row in rows]
    assert {example[2] for example in expected} == {"plain", "psm", "spm"}

    examples = make_examples(docs, settings)
    assert collect_sorted(examples) == sort_rows(expected)
    stored_df = make_df(
        spark,
        "doc_id BIGINT, form STRING, text STRING",
        [(row[0], row[2], row[-1]) for row in expected],
    )
    restored_df = restore_documents(
        with_conflicting_columns(stored_df), settings
    ).select("doc_id", "text")
    assert collect_sorted(restored_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert collect_sorted(compute_round_trip_digests(docs, settings)) == sort_rows(
        (*metadata, sha256(example), sha256(text or ""))
        for (*metadata, example), (_, text) in zip(expected, rows)
    )


def test_piece_table_has_six_descriptors_over_original_text(spark):
    tables = build_piece_tables(
        documents(spark, [(3, "é\nb\nc\nd\n")]), Infilling(percent=100, spm_percent=0)
    )
    (table,) = tables.collect()
    assert table.buffers == ["é\nb\nc\nd\n".encode(), b"<P><M><S>"]
    assert [tuple(piece) for piece in table.pieces[::2]] == [
        (1, 0, 3),
        (1, 6, 3),
        (1, 3, 3),
    ]
    prefix, suffix, middle = table.pieces[1::2]
    assert (prefix.start, middle.start, suffix.start) == (
        0,
        prefix.length,
        9 - suffix.length,
    )
    assert "Exchange" not in tables._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "example",
    [("psm", "<P>a<S>b"), ("spm", "<P>a<S>b<M>"), ("psm", "<P><M><S>"), (None, "a")],
)
def test_restore_raises_on_malformed_example(spark, example):
    # These examples are intentionally malformed.
    with pytest.raises(SparkRuntimeException, match="lacks the sentinels|unknown form"):
        restore_documents(
            make_df(spark, "form STRING, text STRING", [example]), INFILLING
        ).collect()


@pytest.mark.parametrize(
    "settings",
    [
        {"unit": "words"},
        {"percent": 101},
        {"sentinels": ("<a>", "<b>", "a")},
        {"sentinels": ("#a#", "<b>", "<c>")},
    ],
)
def test_rejects_invalid_or_irreversible_config(settings):
    with pytest.raises(ValueError, match="need"):
        Infilling(**settings)


def test_handles_empty_input(spark):
    assert compute_round_trip_digests(documents(spark, []), INFILLING).isEmpty()
