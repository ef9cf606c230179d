"""Order-dependent columns over groups of any size, including the whole table.

A plain window sends each group to one task, so it is used only for inputs that are small or have no
hot keys. Otherwise the rows are range-partitioned and sorted, each range is processed independently,
and one summary per range propagates the result across range boundaries. The ranges are checkpointed
because their boundaries come from a sample and could change if a lost task were recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recordferry.operators.dedupe import first_per_key, window_over
from recordferry.operators.frames import (
    get_broadcast_threshold,
    estimated_bytes,
    create_local_dataframe,
    get_parallelism,
)
from recordferry.operators.skew import SPLITS_PER_TASK, has_hot_keys
from recordferry.workspace import checkpoint

RANGE = "_range"
SERIAL = "_serial"
# Adaptive query execution coalesces this much data into a single task regardless of partitioning.
ONE_TASK_BYTES = 2**20


def groups_fit_tasks(df: DataFrame, within: Sequence[str]) -> bool:
    """Return whether a plain window partitioned by ``within`` keeps the tasks balanced."""
    is_tiny = estimated_bytes(df) <= min(
        ONE_TASK_BYTES, get_broadcast_threshold(df.sparkSession)
    )
    return bool(within) and (is_tiny or not has_hot_keys(df, within))


def _range_partition(
    df: DataFrame, keys: Sequence[str], ranges_per_task: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df``, adding a range ID and a row ID that increases within each range.

    If the ranges will be hash-partitioned later, use several ``ranges_per_task`` so that collisions even out.
    """
    partition_args = (
        []
        if ranges_per_task is None
        else [ranges_per_task * get_parallelism(df.sparkSession)]
    )
    partitioned_df = df.repartitionByRange(*partition_args, *keys).sortWithinPartitions(
        *keys
    )
    return checkpoint(
        partitioned_df.withColumns(
            {RANGE: F.spark_partition_id(), SERIAL: F.monotonically_increasing_id()}
        )
    )


def _preceding_window(within: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        window_over(within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_range_summaries(
    partitioned_df: DataFrame, summaries_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Left-join one summary per range and group. The join is null-safe on the group keys."""
    join_key = F.struct(RANGE, *within)
    keyed_df = summaries_df.withColumn("_piece", join_key).drop(RANGE, *within)
    return (
        partitioned_df.withColumn("_piece", join_key)
        .join(keyed_df, "_piece", "left")
        .drop("_piece")
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending order with nulls first."""
    if groups_fit_tasks(df, within):
        return df.withColumn(
            output_col,
            F.row_number().over(window_over(within).orderBy(*order_by)).cast("bigint"),
        )
    partitioned_df = _range_partition(df, [*within, *order_by])
    range_stats_df = partitioned_df.groupBy(RANGE, *within).agg(
        F.count("*").alias("_rows"), F.min(SERIAL).alias("_first")
    )
    if within:
        preceding_count = F.coalesce(
            F.sum("_rows").over(_preceding_window(within, [RANGE])), F.lit(0)
        )
        offsets_df = range_stats_df.select(
            RANGE, *within, (preceding_count - F.col("_first")).alias("_shift")
        )
        joined_df = _join_range_summaries(partitioned_df, offsets_df, within)
    else:
        joined_df = partitioned_df.join(
            F.broadcast(_range_offsets(range_stats_df)), RANGE
        )
    return joined_df.select(
        *df.columns, (F.col(SERIAL) + F.col("_shift") + 1).alias(output_col)
    )


def _range_offsets(range_stats_df: DataFrame) -> DataFrame:
    """Compute each range's offset from row IDs to global positions. Collects one row per shuffle partition."""
    offsets, preceding_count = [], 0
    for range_id, row_count, first_row_id in sorted(range_stats_df.collect()):
        offsets.append((range_id, preceding_count - first_row_id))
        preceding_count += row_count
    return create_local_dataframe(
        range_stats_df.sparkSession, offsets, f"{RANGE} int, _shift bigint"
    )


def with_preceding_max(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    within: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value_col`` over the preceding rows of the group, or null for the first row."""
    if groups_fit_tasks(df, within):
        return df.withColumn(
            output_col, F.max(value_col).over(_preceding_window(within, order_by))
        )
    partitioned_df = _range_partition(df, [*within, *order_by], SPLITS_PER_TASK)
    range_max_df = partitioned_df.groupBy(RANGE, *within).agg(
        F.max(value_col).alias("_peak")
    )
    preceding_max_df = range_max_df.select(
        RANGE,
        *within,
        F.max("_peak").over(_preceding_window(within, [RANGE])).alias("_carried"),
    )
    local_max_df = partitioned_df.withColumn(
        output_col, F.max(value_col).over(_preceding_window([RANGE, *within], order_by))
    )
    joined_df = _join_range_summaries(
        local_max_df, preceding_max_df.filter(F.col("_carried").isNotNull()), within
    )
    return joined_df.select(
        *df.columns, F.greatest(output_col, "_carried").alias(output_col)
    )


def with_previous_row(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[str],
    within: Sequence[str],
    output_col: str = "previous",
) -> DataFrame:
    """Add a struct of the previous row's ``order_by`` and ``value_cols`` columns, or null for a group's first row.

    Rows with the same group and ordering values are treated as duplicates, and only one of them is returned.
    """
    row_struct = F.struct(*order_by, *value_cols)

    def lag_over(
        column: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        return F.lag(column).over(window_over(partition_cols).orderBy(*order_cols))

    if groups_fit_tasks(df, within):
        previous_sort_key = F.struct(
            *[F.col(output_col)[key].alias(key) for key in order_by]
        )
        is_duplicate = F.col(output_col).isNotNull() & previous_sort_key.eqNullSafe(
            F.struct(*order_by)
        )
        return df.withColumn(output_col, lag_over(row_struct, within, order_by)).filter(
            ~is_duplicate
        )
    keys = [*within, *order_by]
    partitioned_df = _range_partition(
        first_per_key(df, keys, order_by), keys, SPLITS_PER_TASK
    )
    # Copy each range's last row to the start of the next range so that lag can read it, then drop the copy.
    range_ids = sorted(
        row[RANGE] for row in partitioned_df.select(RANGE).distinct().collect()
    )
    next_range_df = create_local_dataframe(
        df.sparkSession, zip(range_ids, range_ids[1:]), f"{RANGE} int, _next int"
    )
    last_rows_df = first_per_key(partitioned_df, [RANGE], [F.desc(SERIAL)]).join(
        F.broadcast(next_range_df), RANGE
    )
    boundary_rows_df = last_rows_df.withColumns(
        {RANGE: F.col("_next"), SERIAL: F.lit(-1)}
    ).drop("_next")
    lagged_df = partitioned_df.unionByName(boundary_rows_df).withColumn(
        output_col, lag_over(row_struct, [RANGE, *within], [SERIAL])
    )
    return lagged_df.filter(F.col(SERIAL) >= 0).drop(RANGE, SERIAL)
