import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.builders import make_df, collect_ordered, collect_sorted
from tests.llm.corpus import documents, make_paragraph
from trialmart.llm import framing, queries, token_records
from trialmart.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)
from trialmart.llm.tokens import Encoder

EOS_TOKEN_ID = 2
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0　'.,!<|7aZéà日👍\x00",
    "'s",
    "'ll",
    " the",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.RECORD_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def plain_crc32c(data):
    register = 0xFFFFFFFF
    for byte in data:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def reference_masked_crc(data):
    crc = plain_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def scan_record_files(output_dir):
    """Yield (doc id, file name, offset, size, token ids) per record, without using the index or the library's reader."""
    for path in sorted(Path(output_dir, "records").iterdir()):
        data, offset = path.read_bytes(), 0
        while offset < len(data):
            end = offset + 12 + int.from_bytes(data[offset : offset + 8], "little")
            payload = data[offset + 12 : end]
            assert data[offset + 8 : offset + 12] == reference_masked_crc(
                data[offset : offset + 8]
            )
            assert data[end : end + 4] == reference_masked_crc(payload)
            id_length, width = struct.unpack_from("<iB", payload)
            ids = (
                memoryview(payload[5 + max(id_length, 0) :])
                .cast({2: "H", 4: "I"}[width])
                .tolist()
            )
            yield (
                None if id_length < 0 else int(payload[5 : 5 + id_length])
            ), path.name, offset, end + 4 - offset, ids
            offset = end + 4


def test_crc32c_matches_bitwise_reference():
    rng = random.Random(0)
    messages = [
        b"123456789",
        *(rng.randbytes(size) for size in [*range(130), 4096, 70_001]),
        bytes(64),
    ]
    assert framing.crc32c(messages).tolist() == [
        0xE3069283,
        *map(plain_crc32c, messages[1:]),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(encoder, ids_of, texts):
    assert [[*ids, EOS_TOKEN_ID] for ids in encoder.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_alphabetic_and_non_alphabetic_chunks_match_reference_tokenizer(
    vocabulary, ids_of
):
    rng = random.Random(1)
    characters = [chr(code) for code in range(0x180)]
    letters = list(filter(str.isalpha, characters))
    words = [
        "".join(rng.choices(rng.choice([letters, characters]), k=rng.randint(1, 4)))
        for _ in range(6000)
    ]
    for text in (" ".join(words), "only plain words", "12 + 34"):
        assert [
            [*ids, EOS_TOKEN_ID] for ids in Encoder(vocabulary).encode(pa.array([text]))
        ] == [ids_of(text)]


@pytest.mark.usefixtures("like_a_cluster")
def test_record_files_index_and_reader_match_reference_tokenizer(
    spark, vocabulary, ids_of, tmp_path
):
    rng = random.Random(1)
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (1, "é 日本 <|endoftext|>"),
        (2, "twice"),
        (2, "twice"),
    ]
    rows += [
        (doc_id, make_paragraph(rng, 2000 if doc_id == 30 else rng.randint(1, 9)))
        for doc_id in range(3, 120)
    ]
    docs_df = documents(spark, rng.sample(rows, len(rows))).repartition(3)

    output_dir = write_token_records(
        docs_df,
        Encoder(vocabulary),
        str(tmp_path),
        end_id=EOS_TOKEN_ID,
        file_bytes=2000,
    )

    expected = [(doc_id, ids_of(text)) for doc_id, text in rows]
    written_records = list(scan_record_files(output_dir))
    starts = list(accumulate((len(ids) for _, ids in expected), initial=0))
    assert [(record[0], record[-1]) for record in written_records] == expected
    assert len({record[1] for record in written_records}) > 16
    assert collect_ordered(read_index(spark, output_dir).orderBy("start")) == [
        (*metadata, len(ids), start)
        for (*metadata, ids), start in zip(written_records, starts)
    ]
    assert collect_ordered(read_token_records(spark, output_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for (doc_id, ids), start in zip(expected, starts)
    ]

    epochs = [
        collect_ordered(
            read_token_records(spark, output_dir, seed=seed).select("start", "ids")
        )
        for seed in (1, 1, 2)
    ]
    assert epochs[0] == epochs[1] != epochs[2] != sorted(epochs[2])
    assert [ids for _, ids in sorted(epochs[0])] == [ids for _, ids in expected]
    subset_df = read_token_records(
        spark,
        output_dir,
        entries=read_index(spark, output_dir).filter("doc_id IN (1, 77)"),
    )
    assert collect_ordered(subset_df.select("doc_id", "ids")) == [
        row for row in expected if row[0] in (1, 77)
    ]


@pytest.mark.parametrize(
    "damage", ["length", "length checksum", "payload", "payload checksum", "cut off"]
)
def test_detects_corrupt_records(damage):
    # These records are corrupted on purpose.
    record = bytearray(framing.encode_records([b"some payload"])[0])
    if damage == "cut off":
        del record[-1]
    else:
        record[
            {"length": 0, "length checksum": 8, "payload": 15, "payload checksum": -1}[
                damage
            ]
        ] ^= 1
    with pytest.raises(framing.CorruptRecordError, match="byte 40 of part"):
        framing.decode_records([bytes(record)], [("part", 40)])


def test_corrupt_file_fails_read_and_is_replaced_by_next_write(
    spark, vocabulary, tmp_path
):
    docs_df = make_df(spark, "doc_id STRING, text STRING", [("é", "one"), ("", "two")])
    output_dir = write_token_records(
        docs_df, Encoder(vocabulary), str(tmp_path), end_id=70_000
    )
    assert collect_ordered(
        read_token_records(spark, output_dir).selectExpr("doc_id", "ids[1]")
    ) == [("", 70_000), ("é", 70_000)]

    # Truncate the file to simulate corruption.
    file = min(Path(output_dir, "records").iterdir())
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match=f"{file.name} is damaged"):
        read_token_records(spark, output_dir).collect()

    assert (
        write_token_records(
            docs_df.limit(0), Encoder(vocabulary), str(tmp_path), end_id=EOS_TOKEN_ID
        )
        == output_dir
    )
    assert read_token_records(spark, output_dir).isEmpty() and not list(
        scan_record_files(output_dir)
    )


def test_failed_task_attempt_leaves_no_partial_output(
    spark, vocabulary, tmp_path, monkeypatch
):
    original_records = token_records._records

    def fail_on_first_attempt(*args):
        yield from original_records(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_records, "_records", fail_on_first_attempt)
    docs_df = documents(spark, [(1, "first"), (2, " an" * 1_500_000), (3, "last")])
    output_dir = write_token_records(
        docs_df, Encoder(vocabulary), str(tmp_path), end_id=EOS_TOKEN_ID, file_bytes=100
    )

    assert sorted(os.listdir(output_dir)) == ["_EDITION", "index", "records"]
    assert (
        sum(file.stat().st_size for file in Path(output_dir, "records").iterdir())
        == 3 * 22 + 2 * 1_500_005
    )
    assert collect_sorted(
        read_token_records(spark, output_dir).select("doc_id", "n_tokens")
    ) == [(1, 2), (2, 1_500_001), (3, 2)]


def test_query_covers_every_document(spark, small_dir, ids_of):
    texts = collect_sorted(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    sequences = [ids_of(text) for _, text in texts]
    assert collect_ordered(queries.binary_token_records(spark, small_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), ids, start in zip(
            texts, sequences, accumulate(map(len, sequences), initial=0)
        )
    ]
