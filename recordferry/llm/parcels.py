"""Shuffle large numbers of small fixed-size records.

Some operators emit a record for every few bytes of the corpus. Row overhead would multiply their size,
so each task packs its records into one binary blob (a *parcel*) per bucket and Spark shuffles the
parcels. The bucket count scales with the data so that each bucket fits in a task's memory.
Keys are also partitioned into *waves* that are shuffled sequentially, so executor disks hold only
one wave at a time, and losing an executor costs at most one wave's work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.llm.arrays import bytes_to_texts, find_runs, mix64, texts_to_bytes
from recordferry.operators.frames import get_parallelism, union_all
from recordferry.operators.skew import SPLITS_PER_TASK
from recordferry.session import overridden
from recordferry.workspace import save

PARCEL_SCHEMA = "bucket bigint, parcel binary"
BUCKET_BYTES = 2**23
# Enough samples to distinguish a hot key (one that would fill half a bucket) from a normal key.
PROBES_PER_BUCKET = 32
# Caps the hot key list serialized with each task at 8 MB. Any key past the cap has under a millionth of the
# records and is treated as a normal key.
MAX_CROWDED_KEYS = 2**20
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def save_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """``save`` the DataFrame and delete its shuffle files immediately instead of waiting for garbage collection."""
    with overridden(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return save(df)


def run_in_waves(num_waves: int, job: Callable[[int], DataFrame]) -> DataFrame:
    """Run and save ``job(wave)`` for each wave sequentially, and return the union of the results."""
    return union_all([save_and_clean_shuffle(job(wave)) for wave in range(num_waves)])


def assign_waves(keys: np.ndarray, num_waves: int) -> np.ndarray:
    """Assign each hash to a wave, using bits that stay uniform even if the hash was selected as a minimum."""
    return (((keys >> 32) & 0xFFFF) * np.uint64(num_waves)) >> 16


def bucket_count(spark: SparkSession, total_bytes: float, bucket_bytes: int) -> int:
    """Return the number of buckets needed to keep each near ``bucket_bytes`` and balance load across tasks."""
    return max(
        math.ceil(total_bytes / bucket_bytes), SPLITS_PER_TASK * get_parallelism(spark)
    )


def probe_stride(record_dtype: np.dtype, bucket_bytes: int) -> int:
    """Return the sampling interval, in records, for the probes passed to ``find_hot_keys``."""
    return max(1, bucket_bytes // record_dtype.itemsize // PROBES_PER_BUCKET)


def find_hot_keys(probes_df: DataFrame) -> np.ndarray:
    """Return the sorted keys that would fill half a bucket, estimated from the sampled keys in ``probes``.

    Hot keys affect only load balancing, not results.
    """
    counts_df = (
        probes_df.select(F.explode("probes").alias("key")).groupBy("key").count()
    )
    hot_keys_df = counts_df.filter(F.col("count") >= PROBES_PER_BUCKET // 2).orderBy(
        F.desc("count"), "key"
    )
    return np.sort(
        hot_keys_df.limit(MAX_CROWDED_KEYS).toArrow()["key"].to_numpy().view(np.uint64)
    )


def pack_parcels(records: np.ndarray, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Hash-partition records by key and pack them into one parcel per non-empty bucket."""
    bucket_ids = (mix64(keys) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, _ = find_runs(bucket_ids[order])
    data = records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    parcels = bytes_to_texts(
        data.ravel(), np.append(starts, len(order)) * records.itemsize
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int64),
            "parcel": parcels.cast(pa.binary()),
        }
    )


def unpack_parcels(
    batches: Iterator[pa.RecordBatch], record_dtype: np.dtype, bucket_bytes: int
) -> Iterator[np.ndarray]:
    """Yield a bucket's records as one array, or in chunks if the bucket is well over its target size."""
    buffers, buffered_bytes = [], 0
    for batch in batches:
        buffers.append(texts_to_bytes(batch["parcel"])[0])
        buffered_bytes += len(buffers[-1])
        if buffered_bytes > 2 * bucket_bytes:
            yield np.concatenate(buffers).view(record_dtype)
            buffers, buffered_bytes = [], 0
    if buffers:
        yield np.concatenate(buffers).view(record_dtype)
