"""Tests that shards are balanced and resharding moves few rows. All texts are synthetic."""

import zlib
from collections import Counter
from random import Random

import pytest

from tallyhouse.errors import ConcurrentWriteError
from tallyhouse.llm.queries import document_shards
from tallyhouse.llm.sharding import (
    ShardMap,
    assign_shards,
    shard_documents,
    with_positions,
)
from tests.llm import texts
from tests.llm.texts import documents
from tests.rows import collect_sorted, listed, read_records, records

ROWS = [
    (n, f"{n % 5000} " + "é" * Random(n % 5000).randrange(200)) for n in range(6000)
]


def assert_balanced(rows, n_shards):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(n_shards))
    assert max(shard_sizes.values()) < 1.02 * min(shard_sizes.values())


def test_resharding_moves_few_rows_and_old_map_versions_remain_usable(spark, tmp_path):
    docs_df = documents(spark, ROWS)
    map_dir = str(tmp_path)
    versions = [
        records(shard_documents(docs_df, map_dir, n).orderBy("doc_id"))
        for n in (8, 9, 7)
    ]
    for rows, n_shards in zip(versions, (8, 9, 7)):
        assert_balanced(rows, n_shards)
        assert len({(row["text"], row["shard"]) for row in rows}) == 5000

    moved = [
        new["shard"] for old, new in zip(*versions[:2]) if old["shard"] != new["shard"]
    ]
    assert len(moved) < 1.2 * len(ROWS) / 9 and moved.count(8) > 0.9 * len(moved)

    initial_map = ShardMap.load(spark, map_dir, version=1)
    assert records(assign_shards(docs_df, initial_map).orderBy("doc_id")) == versions[0]
    assert ShardMap.load(spark, map_dir).version == 3
    with pytest.raises(ConcurrentWriteError):
        initial_map.save(spark, map_dir)


def test_hot_key_is_spread_across_shards(spark, tmp_path):
    docs_df = documents(
        spark, [(n, text if n % 3 else "hot " * 50) for n, text in ROWS]
    )
    assert_balanced(records(shard_documents(docs_df, str(tmp_path), 16)), 16)


def test_query_assigns_all_documents_to_contiguous_slots(spark, sample_dir):
    sharded_df = document_shards(spark, sample_dir)
    bytes_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_records(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in bytes_by_id.items()
    ]
    assert collect_sorted(sharded_df, "doc_id", "size", "text_crc32") == expected
    shard_slots = collect_sorted(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in range(16) for slot in range(counts[shard])
    ]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, tmp_path):
    rows = [(None, None), (1, ""), (2, "x" * 2_000_000), *[(3, "twice")] * 2]
    docs_df = texts.with_clashing_columns(
        documents(spark, rows), "shard", "size", "tie", "position"
    )
    sharded_rows = records(
        with_positions(shard_documents(docs_df, str(tmp_path), 2)).orderBy("doc_id")
    )
    texts.assert_clashing_columns_unchanged(sharded_rows)
    assert [row["size"] for row in sharded_rows] == [1, 1, 2_000_001, 6, 6]
    shard_positions = sorted((row["shard"], row["position"]) for row in sharded_rows)
    assert shard_positions == [(0, 0), (1, 0), (1, 1), (1, 2), (1, 3)]


def test_empty_input_returns_no_rows_and_saves_valid_shard_map(spark, tmp_path):
    assert (
        listed(with_positions(shard_documents(documents(spark, []), str(tmp_path), 4)))
        == []
    )
    assert Counter(ShardMap.load(spark, str(tmp_path)).owners) == dict.fromkeys(
        range(4), 1024
    )
