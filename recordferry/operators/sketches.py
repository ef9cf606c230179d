"""Low-cost summary statistics of large columns, used to plan a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordferry.operators.dedupe import KEY_HASH, prepend_key_hash
from recordferry.operators.frames import create_local_dataframe
from recordferry.operators.ordering import number_rows
from recordferry.workspace import materialize_with_metric, save

HASH_BUCKETS = 16_384


def find_heavy_hitters(df: DataFrame, min_fraction: float) -> DataFrame:
    """Return each ``value`` that makes up at least ``min_fraction`` of its ``series``, with its count in ``rows``.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter makes its bucket heavy, and a
    series has at most ``1 / min_fraction`` such buckets, so those are broadcast and only their values are counted.
    The counts are exact even though very few distinct values are shuffled. The number of series must be small.
    """
    bucketed_df = df.filter(F.col("value").isNotNull()).withColumn(
        "cell", F.pmod(F.xxhash64("value"), F.lit(HASH_BUCKETS))
    )
    min_count = F.ceil(
        F.sum("count").over(Window.partitionBy("series"))
        * F.lit(min_fraction).cast("decimal(9,8)")
    )
    bucket_counts_df = (
        bucketed_df.groupBy("series", "cell").count().withColumn("needed", min_count)
    )
    heavy_buckets_df = bucket_counts_df.filter(F.col("count") >= F.col("needed")).drop(
        "count"
    )
    value_counts_df = (
        bucketed_df.join(F.broadcast(heavy_buckets_df), ["series", "cell"])
        .groupBy("series", "value", "needed")
        .count()
    )
    return value_counts_df.filter(F.col("count") >= F.col("needed")).select(
        "series", "value", F.col("count").alias("rows")
    )


def range_boundaries(df: DataFrame, key_col: str, num_ranges: int) -> DataFrame:
    """Return the keys that split the distinct values of ``key_col`` into ``num_ranges`` ranges as evenly as possible."""
    non_null_df = df.select(F.col(key_col).alias("boundary_key")).filter(
        F.col("boundary_key").isNotNull()
    )
    keys_df, key_count = materialize_with_metric(
        save, non_null_df.distinct(), F.count("*")
    )
    positions = [
        (boundary_number, -(-boundary_number * key_count // num_ranges))
        for boundary_number in range(1, num_ranges)
    ]
    positions_df = create_local_dataframe(
        df.sparkSession, positions, "boundary_number int, position bigint"
    )
    boundaries_df = number_rows(keys_df, ["boundary_key"]).join(
        F.broadcast(positions_df), "position"
    )
    return boundaries_df.select("boundary_number", "boundary_key")


def text_statistics(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Return the non-null count, approximate distinct count and approximate length percentiles per key.

    Both sketches have a bounded size and can be merged across tasks. Values are hashed first because the
    HyperLogLog sketch would skip empty strings.
    """
    hashed_df = df.dropna(subset=text_col).withColumns(
        {"hash": F.xxhash64(text_col), "length": F.length(text_col)}
    )
    stats_df = hashed_df.groupBy(prepend_key_hash(keys)).agg(
        F.count("*").alias("value_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("hash", 13)).alias("distinct_estimate"),
        F.percentile_approx("length", [0.5, 0.99], 1000).alias("lengths"),
    )
    percentiles = F.col("lengths")
    return stats_df.withColumns(
        {"median_length": percentiles[0], "p99_length": percentiles[1]}
    ).drop(KEY_HASH, "lengths")
