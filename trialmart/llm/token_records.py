"""Store a tokenised corpus as files of length-delimited binary records, with a separate offset index.

    <root>/tokens/records/part-0000012-000003.tfrecord  one record per document; file names sort in document order
    <root>/tokens/index/                                Parquet: doc_id, file, offset, size, n_tokens, start

See `framing` for the record format. The payload holds the length of the document id as text (4 bytes; -1 for null),
the bytes per token (1 byte), the id text, and the token ids. Reading an epoch in any order only requires shuffling
the narrow index rows; the tokens are then read directly by offset.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from trialmart.llm.arrays import build_list_array, counts_to_offsets, split_into_batches
from trialmart.llm.framing import encode_records, decode_records
from trialmart.llm.tokens import ID_TYPE, Encoder
from trialmart.llm.workers import Columns, map_batches, map_partitions
from trialmart.operators.ordering import with_running_total
from trialmart.sources import files
from trialmart.sources.scratch import materialize

TARGET_FILE_BYTES = 256 * 2**20
BYTES_PER_READER = 256 * 2**20

_BYTES_PER_STEP = 4 * 2**20
_ENTRIES_PER_BATCH = 10_000
_PAYLOAD_HEADER = struct.Struct("<iB")
_INDEX_COLUMN_TYPES = {
    "id_text": "BINARY",
    "file": "STRING",
    "offset": "BIGINT",
    "size": "BIGINT",
    "n_tokens": "BIGINT",
    "start": "BIGINT",
}


def _serialize(id_text: bytes | None, ids: np.ndarray) -> bytes:
    packed_ids = ids.astype("<u2" if ids.max() < 2**16 else "<u4")
    header = _PAYLOAD_HEADER.pack(
        -1 if id_text is None else len(id_text), packed_ids.itemsize
    )
    return b"".join([header, id_text or b"", packed_ids])


def _deserialize(payload: bytes) -> tuple[bytes | None, np.ndarray]:
    id_length, bytes_per_token = _PAYLOAD_HEADER.unpack_from(payload)
    ids_start = _PAYLOAD_HEADER.size + max(id_length, 0)
    id_text = None if id_length < 0 else payload[_PAYLOAD_HEADER.size : ids_start]
    return id_text, np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=ids_start
    ).astype(ID_TYPE)


def _records(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[bytes, int, bytes]]:
    """Tokenise each document and yield its id, token count and framed record."""
    end_token = np.array([end_id], ID_TYPE)
    for batch in batches:
        for row_slice in split_into_batches(
            pc.binary_length(batch["text"]).to_numpy(), _BYTES_PER_STEP
        ):
            id_texts = batch["id_text"][row_slice].to_pylist()
            sequences = [
                np.concatenate([ids, end_token])
                for ids in encoder.encode(batch["text"][row_slice])
            ]
            yield from zip(
                id_texts,
                map(len, sequences),
                encode_records(list(map(_serialize, id_texts, sequences))),
            )


def _write_files(
    records: Iterator[tuple], folder_uri: str, staging_uri: str, file_bytes: int
) -> Iterator[tuple]:
    """Write one task's records and yield their index entries, with `start` relative to each file.

    A file is moved to its final name only when complete. Retries are idempotent: they write the same bytes and names.
    """
    (filesystem, folder), (_, staging_folder) = FileSystem.from_uri(
        folder_uri
    ), FileSystem.from_uri(staging_uri)
    for file_index, first_record in enumerate(records):
        file_name = (
            f"part-{TaskContext.get().partitionId():07d}-{file_index:06d}.tfrecord"
        )
        temp_name = uuid.uuid4().hex
        offset = start = 0
        with filesystem.open_output_stream(
            f"{staging_folder}/{temp_name}", compression=None, buffer_size=2**20
        ) as stream:
            for id_text, n_tokens, record in chain([first_record], records):
                stream.write(record)
                yield id_text, file_name, offset, len(record), n_tokens, start
                offset, start = offset + len(record), start + n_tokens
                if offset >= file_bytes:
                    break
        filesystem.move(f"{staging_folder}/{temp_name}", f"{folder}/{file_name}")


def _with_global_token_offsets(entries: DataFrame) -> DataFrame:
    file_token_counts = entries.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    file_offsets = with_running_total(
        file_token_counts, ["file"], "tokens", "reached"
    ).selectExpr("file", "reached - tokens AS before")
    return (
        entries.join(file_offsets, "file")
        .withColumn("start", expr("start + before"))
        .drop("before")
    )


def write_token_records(
    docs: DataFrame,
    encoder: Encoder,
    root: str,
    *,
    end_id: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> str:
    """Tokenise `docs` (`doc_id`, `text`), append `end_id` to each, and write the records in `doc_id` order.

    Returns the output folder, `<root>/tokens`, which is published atomically and replaces any previous version. The
    texts are shuffled once, to range-partition them by id. A file is closed after the record that brings it to
    `file_bytes`, so no record is split across files.

    A null or empty text becomes the single token `end_id`. Every row gets a record: null ids come first, and rows with
    the same id are ordered by a hash of their text. An empty input produces an empty index and no record files.
    """
    spark = docs.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    # The last key lets duplicates of one row be split across range partitions, which limits skew.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_docs = docs.selectExpr(
        "doc_id", "nvl(text, '') AS text", "spark_partition_id() AS origin"
    )
    sorted_docs = (
        keyed_docs.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    texts = sorted_docs.selectExpr("binary(string(doc_id)) AS id_text", "text")

    with files.new_edition(spark, root, "tokens") as folder, files.TemporaryFolder(
        spark, folder, "_tasks"
    ) as staging_folder:
        files.make_folder(spark, f"{folder}/records")
        uris = files.to_arrow_uri(spark, f"{folder}/records"), files.to_arrow_uri(
            spark, staging_folder
        )

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            entries = _write_files(
                _records(batches, broadcast_encoder.value, end_id), *uris, file_bytes
            )
            while entry_batch := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield dict(zip(_INDEX_COLUMN_TYPES, zip(*entry_batch)))

        entries = materialize(
            map_partitions(
                texts,
                write_partition,
                ", ".join(map(" ".join, _INDEX_COLUMN_TYPES.items())),
            )
        )
        doc_id = (
            col("id_text")
            .cast("string")
            .cast(docs.schema["doc_id"].dataType)
            .alias("doc_id")
        )
        _with_global_token_offsets(entries).select(
            doc_id, *list(_INDEX_COLUMN_TYPES)[1:]
        ).write.parquet(f"{folder}/index")
    return f"{root}/tokens"


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `file`, `offset` and `size` in bytes, `n_tokens`, and global token offset `start`."""
    return spark.read.parquet(f"{folder}/index")


def _fetch_payloads(entries: pa.RecordBatch, folder_uri: str) -> list[bytes]:
    """Fetch and verify the payloads of index entries, coalescing contiguous records into a single read."""
    filesystem, folder = FileSystem.from_uri(folder_uri)
    file_names, offsets, sizes = (
        entries[column].to_numpy(zero_copy_only=False)
        for column in ("file", "offset", "size")
    )
    run_boundaries = (
        np.flatnonzero(
            (file_names[1:] != file_names[:-1])
            | (offsets[1:] != offsets[:-1] + sizes[:-1])
        )
        + 1
    )
    records = [b""] * len(entries)
    runs = sorted(
        (file_names[start], start, end)
        for start, end in pairwise([0, *run_boundaries, len(entries)])
    )
    for file_name, runs_in_file in groupby(runs, key=lambda run: run[0]):
        with filesystem.open_input_file(f"{folder}/{file_name}") as file:
            for _, start, end in runs_in_file:
                bounds = counts_to_offsets(sizes[start:end]).tolist()
                data = file.read_at(bounds[-1], offsets[start])
                records[start:end] = [data[low:high] for low, high in pairwise(bounds)]
    return decode_records(records, list(zip(file_names, offsets)))


def _read_batch(
    batch: pa.RecordBatch, folder_uri: str, with_ids: bool
) -> Iterator[Columns]:
    for row_slice in split_into_batches(batch["size"].to_numpy(), _BYTES_PER_STEP):
        id_texts, sequences = zip(
            *map(_deserialize, _fetch_payloads(batch[row_slice], folder_uri))
        )
        token_counts = list(map(len, sequences))
        checksums = list(map(zlib.crc32, sequences))
        columns = {
            "doc_id": id_texts,
            "start": batch["start"][row_slice],
            "n_tokens": token_counts,
            "ids_crc32": checksums,
        }
        if with_ids:
            columns["ids"] = build_list_array(
                counts_to_offsets(token_counts),
                np.concatenate(sequences).astype(np.int32),
            )
        yield columns


def read_token_records(
    spark: SparkSession,
    folder: str,
    *,
    entries: DataFrame | None = None,
    seed: int | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Read all records in `folder`, or only those for the given index `entries`, and verify their checksums.

    The columns are `doc_id`, `start`, `n_tokens`, `ids_crc32` (of the ids as little-endian 32-bit integers) and, if
    `with_ids` is set, `ids`. Rows are returned in file order or, given a `seed`, in a shuffled order that is the same
    on any cluster. Each task reads about `BYTES_PER_READER`. A corrupt record fails the job with its file and offset.
    """
    entries = read_index(spark, folder) if entries is None else entries
    num_tasks = math.ceil(
        (entries.agg(F.sum("size")).first()[0] or 0) / BYTES_PER_READER
    )
    sort_keys = ["start"] if seed is None else [xxhash64(lit(seed), "start"), "start"]
    partitioned_entries = entries.select(
        "file", "offset", "size", "start"
    ).repartitionByRange(
        max(num_tasks, spark.sparkContext.defaultParallelism), *sort_keys
    )
    read_batch = partial(
        _read_batch,
        folder_uri=files.to_arrow_uri(spark, f"{folder}/records"),
        with_ids=with_ids,
    )
    schema = "doc_id STRING, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    rows = map_batches(
        partitioned_entries.sortWithinPartitions(*sort_keys),
        read_batch,
        f"{schema}, ids ARRAY<INT>" if with_ids else schema,
    )
    return rows.withColumn(
        "doc_id", col("doc_id").cast(entries.schema["doc_id"].dataType)
    )
