"""Sharding with jump consistent hashing (Lamping and Veach, 2014), which allows adding shards later.

A key's shard depends only on the key and the shard count, so there is no hash ring or lookup table to store.
Going from n to m shards moves a fraction (m - n) / m of the keys, all of them into the new shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.operators.ordering import number_rows

# The multiplier of the linear congruential generator in the published algorithm.
JUMP_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key. A key jumps forward until its next shard is out of range."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        keys = keys * JUMP_MULTIPLIER + 1
        targets = ((shard_ids[active] + 1.0) * (2.0**31 / ((keys >> 33) + 1))).astype(
            np.int64
        )
        in_range = targets < shards
        active, keys = active[in_range], keys[in_range]
        shard_ids[active] = targets[in_range]
    return shard_ids


def key_hash(key: str) -> Column:
    """Hash the key as a string, so that widening the column type does not change shard assignments."""
    return F.xxhash64(F.col(key).cast("string"))


def shard_id(key: str, shards: int) -> Column:
    """Return the zero-based shard id for a key column. Null is treated as a regular key."""
    if shards < 1:
        raise ValueError("There must be at least one shard")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), shards))

    return jump_hash_udf(key_hash(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, so each shard is in pseudorandom order and rows keep their relative order when
    shards are added. Numbering runs over sorted ranges rather than in a single task per shard.

    Rows with the same key, including null, share a shard and get consecutive slots ordered by content hash;
    duplicate rows each get their own slot. Other columns never affect the shard, regardless of length or
    nulls. Existing ``shard`` and ``slot`` columns are replaced. Empty input produces empty output.
    """
    row_struct = F.struct(
        *[f"`{name.replace('`', '``')}`" for name in rows.drop("shard", "slot").columns]
    )
    sharded = rows.select(
        row_struct.alias("row"),
        shard_id(key, shards).alias("shard"),
        key_hash(key).alias("key"),
        F.xxhash64(row_struct.cast("string")).alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    numbered = number_rows(sharded, ["key", "content", "origin"], ["shard"])
    return numbered.select("row.*", "shard", (F.col("position") - 1).alias("slot"))


def moved_rows(rows: DataFrame, key: str, shards: int, target_shards: int) -> DataFrame:
    """Return the rows that move when resharding to ``target_shards``, with their ``shard`` and ``grown_shard``."""
    sharded = rows.withColumns(
        {"shard": shard_id(key, shards), "grown_shard": shard_id(key, target_shards)}
    )
    return sharded.filter("shard != grown_shard")


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new ``path``. Large shards span multiple files."""
    assign_shards(rows, key, shards).write.partitionBy("shard").parquet(path)
