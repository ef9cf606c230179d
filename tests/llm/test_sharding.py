import zlib
from collections import Counter

import numpy as np

from recordferry.llm import queries
from recordferry.llm.sharding import assign_shards, jump_hash, moved_rows, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

KEYS = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    assert_rows(
        [(row.shard, row.slot) for row in rows],
        [(shard, n) for shard in shard_sizes for n in range(shard_sizes[shard])],
    )


def test_vectorized_jump_hash_matches_scalar_reference():
    for n_shards in (1, 8, 1000, 2**31 - 1):
        assert jump_hash(KEYS[:500], n_shards).tolist() == [
            reference_jump_hash(key, n_shards) for key in KEYS[:500].tolist()
        ]


def test_shards_are_balanced_and_adding_shards_moves_minimal_keys():
    before = jump_hash(KEYS, 8)
    after = jump_hash(KEYS, 10)
    assert np.allclose(np.bincount(before) / len(KEYS), 1 / 8, rtol=0.05)
    assert set(after[before != after]) == {8, 9}
    assert abs((before != after).mean() - 2 / 10) < 0.01


def test_skewed_null_and_duplicate_keys_get_contiguous_slots_regardless_of_partitioning(
    spark, large_inputs
):
    rows = (
        [(n, None) for n in range(200)]
        + [(7, "copy")] * 100
        + [(None, ""), (None, "x" * 3_000_000)]
    )
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS slot"
    )
    sharded_rows = assign_shards(docs, "doc_id", 5).collect()
    assert_rows([(row.doc_id, row.text) for row in sharded_rows], rows)
    assert_contiguous_slots(sharded_rows)
    assert_conflicting_columns_preserved(sharded_rows)
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == 201
    assert_rows(assign_shards(docs.coalesce(1), "doc_id", 5).collect(), sharded_rows)


def test_moved_rows_match_rows_written_to_new_shard(spark, tmp_path):
    docs = documents(spark, [(n, "text") for n in range(300)])
    write_shards(docs, "doc_id", 4, str(tmp_path / "shards"))
    last_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=3"))
    assert_rows(
        moved_rows(docs, "doc_id", 3, 4).select("doc_id"),
        last_shard_df.select("doc_id"),
    )


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), "doc_id", 8).collect() == []


def test_query_assigns_every_document_to_a_shard(spark, data_dir):
    sharded_rows = queries.jump_sharding(spark, data_dir).collect()
    encoded_texts = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_rows(
        [row[:4] for row in sharded_rows],
        [
            (doc_id, len(data) + 1, zlib.crc32(data), "key")
            for doc_id, data in encoded_texts
        ],
    )
    assert_contiguous_slots(sharded_rows)
    assert {
        row.grown_shard for row in sharded_rows if row.grown_shard != row.shard
    } == {8}
