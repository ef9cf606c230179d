"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recordferry.operators.skew import get_split_columns

KEY_HASH = "_key_hash"


def prepend_key_hash(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash to a composite key, which preserves grouping but sorts several times faster.

    Spark sorts on an eight-byte prefix of the first column and compares whole rows on ties. Putting
    the hash first makes ties between groups rare.
    """
    return [F.xxhash64(*keys).alias(KEY_HASH), *keys] if len(keys) > 1 else list(keys)


def window_over(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``."""
    return Window.partitionBy(*prepend_key_hash(keys))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark plans a filter on the first rank as a group limit on both sides of the shuffle. Each map task
    emits at most one row per key, so even a hot key that holds most of the table causes no skew
    after the shuffle. Unlike ``max_by`` over a struct, this also preserves column pruning.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    rank = F.row_number().over(window_over(keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the top row per key by ``order_by`` (default: all non-key columns), descending with nulls last."""
    sort_columns = (
        [name for name in df.columns if name not in keys]
        if order_by is None
        else order_by
    )
    return first_per_key(df, keys, [F.desc_nulls_last(name) for name in sort_columns])


def greatest_per_colocated_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``greatest_per_key``, without a shuffle, after ``colocate`` has kept each key's rows together."""
    window = Window.partitionBy(
        *get_split_columns(df), *prepend_key_hash(keys)
    ).orderBy(*map(F.desc_nulls_last, order_by))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def append_missing(
    updates_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by key: return all of ``updates_df`` plus the unmatched rows of ``existing_df``."""
    unchanged_df = existing_df.join(
        updates_df.select(*keys).distinct(), list(keys), "left_anti"
    )
    return updates_df.unionByName(unchanged_df, allowMissingColumns=True)
