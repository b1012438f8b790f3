import bisect
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import make_df
from tests.llm.corpus import documents, make_paragraph
from trialmart.llm import packing, queries, tokens
from trialmart.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from trialmart.llm.tokens import DEFAULT_VOCABULARY, Encoder

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x00\x85\xa0 ́ΣİAe1'.<",
    "'s",
    "<|endoftext|>",
    "word",
    "😀",
    "漢字",
]


def get_tokenizer_path(name: str = DEFAULT_VOCABULARY) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def validate_and_count_tokens(placements) -> list[int]:
    """Check (sequence_id, offset, length) placements for gaps and overlaps, and return each sequence's token count."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


def sequential_best_fit(sizes: list[int], capacity: int) -> int:
    gaps = []
    for size in sorted(sizes, reverse=True):
        gap_index = bisect.bisect_left(gaps, size)
        bisect.insort(
            gaps, (gaps.pop(gap_index) if gap_index < len(gaps) else capacity) - size
        )
    return len(gaps)


def place(spark, sizes: list[int], capacity: int) -> list[tuple[int, int, int]]:
    chunks_df = make_df(spark, "id BIGINT, size INT", list(enumerate(sizes, start=1)))
    rows = sorted(pack_best_fit(chunks_df, capacity).collect())
    return [
        (row.sequence_id, row.offset, size)
        for row, size in zip(rows, sizes, strict=True)
    ]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_BYTES_PER_STEP", 50)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 5000)
    encoder = Encoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(
        deadline=None,
        database=None,
        derandomize=True,
        max_examples=300,
        suppress_health_check=list(HealthCheck),
    )
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        )
    )
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
        ] == expected

    assert_ids_match()


def test_best_fit_picks_smallest_fitting_gap_and_resolves_conflicts_by_rank(spark):
    sequence_ids = [
        sequence_id for sequence_id, _, _ in place(spark, [60, 70, 80, 19, 19], 100)
    ]
    assert len(set(sequence_ids[:3])) == 3
    assert sequence_ids[3:] == [sequence_ids[2], sequence_ids[1]]


def test_sequence_count_is_within_two_percent_of_sequential_best_fit(
    spark, like_a_cluster
):
    rng = random.Random(0)
    sizes = [min(200, 1 + int(rng.expovariate(1 / 70))) for _ in range(2000)] + [
        33
    ] * 1000
    token_counts = validate_and_count_tokens(place(spark, sizes, 200))
    assert max(token_counts) <= 200
    assert len(token_counts) <= 1.02 * sequential_best_fit(sizes, 200)


@pytest.mark.parametrize(("size", "sequences"), [(1, 3), (34, 150), (100, 300)])
def test_packs_equal_sized_chunks(spark, size, sequences):
    assert len(validate_and_count_tokens(place(spark, [size] * 300, 100))) == sequences


def test_tiny_chunk_with_large_gaps_does_not_explode_row_count(spark, monkeypatch):
    row_counts, original_match = [], packing._match
    monkeypatch.setattr(
        packing,
        "_match",
        lambda df: row_counts.append(df.count()) or original_match(df),
    )
    assert (
        len(validate_and_count_tokens(place(spark, [1025] * 2000 + [1], 2048))) == 2000
    )
    assert row_counts == [4001, 2001]


def test_edge_case_documents_round_trip_through_assembled_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, make_paragraph(random.Random(1), 3000)),
        (None, "b"),
    ]
    rows += rows[2:3]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, *ids[start : start + 64]) for start in range(0, len(ids), 64)
        )

    actual = Counter()
    packed_df = pack_documents(
        documents(spark, rows), Encoder(), capacity=64, with_ids=True
    )
    for row in assemble_sequences(packed_df).collect():
        assert len(row.ids) <= 64
        actual.update(
            (doc_id, *row.ids[a:b])
            for doc_id, a, b in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
        )
    assert actual == expected


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), Encoder()).collect() == []


def test_packed_sequences_query_on_sample_data(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc in queries.read_table(spark, small_dir, "documents").collect():
        ids = [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk_bytes = b"".join(
                token.to_bytes(4, "little") for token in ids[start : start + 2048]
            )
            expected.append(
                (
                    doc.doc_id,
                    chunk_index,
                    start,
                    len(chunk_bytes) // 4,
                    zlib.crc32(chunk_bytes),
                )
            )
    rows = queries.packed_sequences(spark, small_dir).collect()
    token_counts = validate_and_count_tokens(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert max(token_counts) <= 2048
    assert (
        len(token_counts) <= sequential_best_fit([row.length for row in rows], 2048) + 1
    )
