import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpus import documents
from trialmart.llm import queries
from trialmart.llm.sharding import assign_shards, write_shards

SOURCE_COUNTS = {"hot": 601, "middle": 240, None: 160, "rare": 2}


def test_shards_are_contiguous_ranges_ordered_by_fractional_rank(spark, like_a_cluster):
    sources = [source for source, count in SOURCE_COUNTS.items() for _ in range(count)]
    docs_df = documents(
        spark, [(doc_id, "", None, source) for doc_id, source in enumerate(sources)]
    )
    ranks, sort_keys = Counter(), []
    for doc in docs_df.orderBy(xxhash64(lit(3), "doc_id")).collect():
        ranks[doc.source] += 1
        sort_keys.append(
            (
                (ranks[doc.source] - 0.5) / SOURCE_COUNTS[doc.source],
                doc.source or "",
                doc.doc_id,
            )
        )

    shards_df = assign_shards(
        docs_df.repartition(5), 8, carry=["doc_id", "source"], seed=3
    )
    assignments = shards_df.orderBy("shard", "slot").collect()
    assert [row.doc_id for row in assignments] == [
        doc_id for _, _, doc_id in sorted(sort_keys)
    ]
    for shard in range(8):
        rows = [row for row in assignments if row.shard == shard]
        assert [row.slot for row in rows] in (list(range(125)), list(range(126)))
        assert all(
            abs(sum(row.source == name for row in rows) - count / 8) < 2
            for name, count in SOURCE_COUNTS.items()
        )


def test_write_shards_preserves_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "b"),
        (3, "c"),
        (3, "c"),
        (3, "d"),
        (4, "long " * 300_000),
    ]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 3)
    actual = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in written_rows] in ([0, 1], [0, 1, 2])
        actual += [
            (row["doc_id"], row["text"])
            for row in written_rows
            if row["size"] == "extra"
        ]
    assert Counter(actual) == Counter(rows)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    assignments = assign_shards(
        documents(spark, [(doc_id, "") for doc_id in range(count)]), 8
    ).collect()
    assert (
        len({row.shard for row in assignments if row.slot == 0})
        == len(assignments)
        == count
    )


def test_shard_manifest_on_sample_data(spark, small_dir):
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in queries.read_table(spark, small_dir, "documents").collect()
    }
    manifest_df = queries.document_shards(spark, small_dir)
    slots_by_shard = defaultdict(list)
    assert [dtype for _, dtype in manifest_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    for row in manifest_df.orderBy("slot").collect():
        text = texts.pop(row.doc_id)
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 1,
            zlib.crc32(text),
            "rows",
            None,
        )
        slots_by_shard[row.shard].append(row.slot)
    assert not texts
    assert sorted(slots_by_shard) == list(range(8))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
