"""Skew-aware joins that keep tasks balanced when one key holds a large share of the rows."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from recordferry.operators.frames import (
    get_broadcast_threshold,
    input_bytes,
    is_broadcastable,
    get_parallelism,
)
from recordferry.workspace import checkpoint, materialize_with_metric, save

# Lookup rows are replicated, so join types that return unmatched lookup rows are not supported.
JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Hot keys are divided into splits smaller than a task's share, since several splits may hash to the same task.
SPLITS_PER_TASK = 4
# With this many hash buckets per split, a bucket exceeds the split size only if one of its keys nearly does.
BUCKETS_PER_SPLIT = 8
# The column that ``colocate`` partitions by. Its metadata records the scheme, so a lookup can be co-partitioned.
SPLIT_COLUMN = "_piece"
# Colocated rows expand severalfold within a task, so partitions are kept small. Many small splits balance the tasks.
ROWS_PER_TASK = 2**17
FILE_BYTES_PER_TASK = 2**23
LEAST_PIECES = 256
# A colocated row is compared with every lookup row in its group. Larger groups are joined on the full key instead.
MOST_COMPARISONS = 1024


def hot_keys(
    rows: DataFrame, keys: Sequence[str], pieces: int | None = None
) -> dict[int, int]:
    """Map the ``xxhash64`` of each key that would overload a task to the number of tasks it needs.

    This reads only the key columns and counts them map-side. A hot key holds more than ``1 / pieces``
    of the rows, so there are fewer than ``pieces`` hot keys and none is missed.
    """
    observation = Observation()
    pieces = pieces or SPLITS_PER_TASK * get_parallelism(rows.sparkSession)
    key_counts_df = rows.groupBy(F.xxhash64(*keys).alias("key")).agg(
        F.count("*").alias("size")
    )
    top_keys = (
        key_counts_df.observe(observation, F.sum("size").alias("rows"))
        .orderBy(F.desc("size"))
        .limit(pieces)
        .collect()
    )
    if not top_keys:
        return {}
    rows_per_split = math.ceil(observation.get["rows"] / pieces)
    return {
        key_hash: math.ceil(row_count / rows_per_split)
        for key_hash, row_count in top_keys
        if row_count > rows_per_split
    }


def has_hot_keys(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key is hot. Balanced hash buckets rule that out without shuffling per-key counts."""
    num_splits = SPLITS_PER_TASK * get_parallelism(rows.sparkSession)
    bucket_counts_df = rows.groupBy(
        F.pmod(F.xxhash64(*keys), F.lit(BUCKETS_PER_SPLIT * num_splits))
    ).count()
    max_count, total_count = bucket_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    return bool(
        total_count
        and max_count > math.ceil(total_count / num_splits)
        and hot_keys(rows, keys, num_splits)
    )


def _ways(key_hash_col: str, hot: dict[int, int]) -> Column:
    """Return each key's salt count, rounded up to a power of two so it takes a few set lookups per row and no join."""
    hashes_by_salt_count = defaultdict(list)
    for key_hash, num_tasks in hot.items():
        hashes_by_salt_count[1 << (num_tasks - 1).bit_length()].append(f"{key_hash}L")
    cases = [
        f"WHEN {key_hash_col} IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _with_salt_count(
    rows: DataFrame, keys: Sequence[str], hot: dict[int, int]
) -> DataFrame:
    salt_count = _ways("_key", hot) if hot else F.lit(1)
    return (
        rows.withColumn("_key", F.xxhash64(*keys))
        .withColumn("_ways", salt_count)
        .drop("_key")
    )


def _replicate_per_salt(
    lookup_df: DataFrame, fact_df: DataFrame, keys: Sequence[str], hot: dict[int, int]
) -> DataFrame:
    cast_lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(fact_df.schema[key].dataType) for key in keys}
    )
    salts = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    return (
        _with_salt_count(cast_lookup_df, keys, hot)
        .withColumn("_salt", salts)
        .drop("_ways")
    )


def _has_key_count_above(rows: DataFrame, keys: Sequence[str], max_count: int) -> bool:
    return (
        not rows.groupBy(F.xxhash64(*keys))
        .count()
        .filter(F.col("count") > max_count)
        .isEmpty()
    )


def choose_partition_count(rows: DataFrame, rows_per_task: int | None = None) -> int:
    """Return a partition count that uses all cores and scales with the input to keep partition size bounded."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    target_rows = rows_per_task or ROWS_PER_TASK
    return num_cores * math.ceil(
        max(rows.count() / target_rows, input_bytes(rows) / FILE_BYTES_PER_TASK, 1)
        / num_cores
    )


def colocate(
    rows: DataFrame, group: Sequence[str], subgroup: Sequence[str]
) -> DataFrame:
    """Repartition by ``group`` once for several downstream steps, splitting large groups by ``subgroup``.

    Afterwards, grouping by the subgroup and ``get_split_columns`` needs no shuffle, nor does a ``join_lookup``
    on keys that include the group. Small inputs are returned unchanged, without ``SPLIT_COLUMN``. So are inputs with
    a subgroup that would overload a task, since map-side aggregation reduces it before the grouping's own shuffle.
    """
    if is_broadcastable(rows) and input_bytes(rows) <= get_broadcast_threshold(
        rows.sparkSession
    ):
        return rows
    num_partitions = choose_partition_count(rows)
    hot = hot_keys(rows, group, max(SPLITS_PER_TASK * num_partitions, LEAST_PIECES))
    with_salt_count_df = _with_salt_count(rows, group, hot)
    if hot and _has_key_count_above(
        with_salt_count_df.filter("_ways > 1"), subgroup, ROWS_PER_TASK
    ):
        return rows
    split_id = F.hash(*group, F.pmod(F.xxhash64(*subgroup), F.col("_ways")).cast("int"))
    split_metadata = {"group": list(group), "hot": json.dumps(list(hot.items()))}
    return (
        with_salt_count_df.select(
            "*", split_id.alias(SPLIT_COLUMN, metadata=split_metadata)
        )
        .drop("_ways")
        .repartition(num_partitions, SPLIT_COLUMN)
    )


def get_split_columns(rows: DataFrame) -> list[str]:
    """Return the column that colocated rows must keep and group by to avoid a shuffle, or ``[]`` for other rows."""
    return [SPLIT_COLUMN] if SPLIT_COLUMN in rows.columns else []


def _join_colocated(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: JoinType
) -> DataFrame:
    """Join colocated facts to a lookup by replicating each lookup row to every split of its group."""
    split_metadata = fact_df.schema[SPLIT_COLUMN].metadata
    lookup_aliases = {key: f"_their_{key}" for key in (*on, SPLIT_COLUMN)}
    group = split_metadata["group"]
    replicated_df = _replicate_per_salt(
        lookup_df, fact_df, group, dict(json.loads(split_metadata["hot"]))
    )
    split_lookup_df = (
        replicated_df.withColumn(SPLIT_COLUMN, F.hash(*group, "_salt"))
        .drop("_salt")
        .withColumnsRenamed(lookup_aliases)
    )
    # Use BETWEEN instead of equality, because Spark would reshuffle the facts by every equi-join key.
    key_conditions = [
        F.col(key).between(F.col(lookup_aliases[key]), F.col(lookup_aliases[key]))
        for key in sorted(on, key=group.count)
    ]
    return fact_df.join(
        split_lookup_df.hint("merge"),
        [F.col(SPLIT_COLUMN) == F.col(lookup_aliases[SPLIT_COLUMN]), *key_conditions],
        how,
    ).drop(*lookup_aliases.values())


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType,
    spread_by: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys to spread their fact rows over several tasks.

    Only the lookup rows of hot keys are replicated. The salt is a hash of ``spread_by`` plus the input
    partition ID, which spreads even exact duplicates. It is deterministic and independent of row order, so
    a recomputed task sends every row to the same partition as before.

    Hot keys are detected in ``fact_df``. If that is expensive to compute, pass a cheaper table with the
    same keys as ``keys_from``, such as the stored table that a chain of joins starts from.
    """
    hot = (
        {}
        if is_broadcastable(lookup_df)
        else hot_keys(fact_df if keys_from is None else keys_from, on)
    )
    if not hot:
        return fact_df.join(lookup_df, list(on), how)
    salt_count = F.col("_ways")
    salt = F.pmod(
        F.pmod(F.hash(*spread_by), salt_count) + F.spark_partition_id(), salt_count
    )
    salted_df = (
        _with_salt_count(fact_df, on, hot).withColumn("_salt", salt).drop("_ways")
    )
    return salted_df.join(
        _replicate_per_salt(lookup_df, fact_df, on, hot), [*on, "_salt"], how
    ).drop("_salt")


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    *,
    spread_by: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table of any size that has few rows per key.

    A lookup that Spark already knows to be small is left to the planner. Any other is materialized and sized
    by its string representation: it is broadcast if it fits the session's broadcast threshold, and otherwise
    the join is salted. ``spread_by`` names fact columns that vary within a key. Facts from ``colocate`` keep
    their partitioning where possible, and otherwise lose their ``SPLIT_COLUMN``.
    """
    if get_split_columns(fact_df) and set(
        group := fact_df.schema[SPLIT_COLUMN].metadata["group"]
    ) <= set(on):
        lookup_df = save(lookup_df)
        if not _has_key_count_above(lookup_df, group, MOST_COMPARISONS):
            return _join_colocated(fact_df, lookup_df, on, how)
    if is_broadcastable(lookup_df):
        return fact_df.join(lookup_df, list(on), how)
    lookup_df, size_bytes = materialize_with_metric(
        checkpoint,
        lookup_df,
        F.sum(F.octet_length(F.struct(*lookup_df.columns).cast("string"))),
    )
    if (size_bytes or 0) <= get_broadcast_threshold(fact_df.sparkSession):
        return fact_df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(
        fact_df.drop(SPLIT_COLUMN), lookup_df, on, how, spread_by, keys_from
    )
