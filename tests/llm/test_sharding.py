"""Tests that each row is assigned to one shard, slots are contiguous, and shard boundaries are within tolerance."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest

from pricewatch.llm import queries, sharding
from pricewatch.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, get_physical_plan, read_stored_rows


def assert_balanced_and_gapless(
    rows: list, num_shards: int, tolerance: float = 0.001
) -> None:
    total_bytes = sum(row.size for row in rows)
    max_row_bytes = max(row.size for row in rows)
    for shard in range(num_shards + 1):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        offset = sum(row.size for row in rows if row.shard < shard)
        assert slots == list(range(len(slots)))
        assert abs(offset - total_bytes * shard / num_shards) <= max(
            tolerance * total_bytes / num_shards, max_row_bytes / 2
        )


def generate_variable_length_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [f"{i} " + "é" * rng.randint(0, 200) for i in range(count)]


def test_sample_documents(spark, data_dir):
    rows = queries.balanced_shards(spark, data_dir).collect()
    payloads = [
        (row["doc_id"], row["text"].encode())
        for row in read_stored_rows(data_dir, "documents")
    ]
    assert_same_rows(
        [row[:4] for row in rows],
        [(i, len(data) + 8, zlib.crc32(data), "bytes") for i, data in payloads],
    )
    assert_balanced_and_gapless(rows, queries.SHARDS)


def test_matches_sort_and_cumulative_sum_reference(spark):
    docs_df = documents(spark, generate_variable_length_texts(500))
    keyed_rows = docs_df.selectExpr(
        "xxhash64(text) AS key", "doc_id", "octet_length(text) + 8 AS size"
    ).collect()
    sorted_rows = sorted(keyed_rows, key=lambda row: row.key % 2**64)
    offsets = [0, *accumulate(row.size for row in sorted_rows)]
    boundaries = [
        min(
            range(len(offsets)), key=lambda i: abs(offsets[i] - offsets[-1] * shard / 7)
        )
        for shard in range(8)
    ]
    shards = [sorted_rows[start:stop] for start, stop in pairwise(boundaries)]
    expected = [
        (row.doc_id, shard, slot)
        for shard, rows in enumerate(shards)
        for slot, row in enumerate(rows)
    ]
    assert_same_rows(
        assign_shards(docs_df, 7, tolerance=0).select("doc_id", "shard", "slot"),
        expected,
    )


def test_splits_hot_key_and_colocates_small_duplicate_groups(spark):
    texts = [
        *generate_variable_length_texts(1500),
        *["hot" * 30] * 1500,
        *[f"twin {i // 2}" for i in range(4000)],
    ]
    rows = assign_shards(documents(spark, texts), 24).collect()
    assert_balanced_and_gapless(rows, 24)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot" * 30
    ]


def test_multiple_tasks_per_shard_assign_same_slots_with_one_shuffle(
    spark, monkeypatch
):
    docs_df = documents(spark, generate_variable_length_texts(2000))
    expected = assign_shards(docs_df.repartition(5), 2).collect()
    monkeypatch.setattr(sharding, "_RANGE_BYTES", 1000)
    sharded_df = assign_shards(docs_df, 2)
    assert (
        get_physical_plan(sharded_df).count("Exchange") == 1
        and sharded_df.rdd.getNumPartitions() == 8
    )
    assert_same_rows(sharded_df, expected)


def test_preserves_edge_case_rows_and_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, None), (4, "a"), (4, "a")]
    sharded_rows = assign_shards(
        with_conflicting_columns(
            frame(spark, DOCS_SCHEMA, rows), "size", "shard", "range"
        ),
        24,
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.key, row.range) for row in sharded_rows
    ) == Counter((*row, "mine", "mine") for row in rows)
    assert_balanced_and_gapless(sharded_rows, 24)


def test_writes_output_partitioned_by_shard(spark, tmp_path):
    write_shards(
        documents(spark, generate_variable_length_texts(300)), str(tmp_path / "out"), 3
    )
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_balanced_and_gapless(spark.read.parquet(str(tmp_path / "out")).collect(), 3)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 24).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, ["a"]), 0)
