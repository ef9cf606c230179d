"""Joins and window operations match reference results on skewed data where one key has a third of the rows."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from recordferry.operators.dedupe import greatest_per_key
from recordferry.operators.frames import create_local_dataframe
from recordferry.operators.ordering import (
    number_rows,
    with_preceding_max,
    with_previous_row,
)
from recordferry.operators.skew import hot_keys, join_lookup
from tests.support import assert_rows, get_physical_plan

SCHEMA = "grp string, step int, value int"


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    groups = (
        ["hot"] * 400 + [None] * 100 + [f"g{rng.randrange(200)}" for _ in range(700)]
    )
    rows = [
        (group, step, rng.choice([None, *range(step + 1)]))
        for step, group in enumerate(groups)
    ]
    return rng.sample(rows, len(rows))


def with_history(rows):
    """Yield each row in step order, along with the preceding rows in its group."""
    preceding_by_group = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        yield row, preceding_by_group[row[0]]
        preceding_by_group[row[0]].append(row)


def test_rows_are_numbered_within_groups(spark, any_size, skewed):
    numbered_df = number_rows(
        create_local_dataframe(spark, skewed, SCHEMA), ["step"], ["grp"]
    )
    assert_rows(
        numbered_df,
        [
            (*row, len(preceding_rows) + 1)
            for row, preceding_rows in with_history(skewed)
        ],
    )


def test_global_row_numbering_avoids_single_partition(spark, any_size, skewed):
    numbered_df = number_rows(create_local_dataframe(spark, skewed, SCHEMA), ["step"])
    assert_rows(numbered_df, [(*row, row[1] + 1) for row in skewed])
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_preceding_max_spans_range_partitions(spark, any_size, skewed):
    preceding_max_df = with_preceding_max(
        create_local_dataframe(spark, skewed, SCHEMA),
        "value",
        ["step"],
        ["grp"],
        "peak",
    )
    expected = [
        (
            *row,
            max(
                (value for *_, value in preceding_rows if value is not None),
                default=None,
            ),
        )
        for row, preceding_rows in with_history(skewed)
    ]
    assert_rows(preceding_max_df, expected)


def test_previous_row_spans_range_partitions_and_removes_duplicates(
    spark, any_size, skewed
):
    lagged_df = with_previous_row(
        create_local_dataframe(spark, skewed + skewed[:1] * 600, SCHEMA),
        ["value"],
        ["step"],
        ["grp"],
    )
    assert_rows(
        lagged_df,
        [
            (*row, preceding_rows[-1][1:] if preceding_rows else None)
            for row, preceding_rows in with_history(skewed)
        ],
    )


def test_empty_input_returns_no_rows(spark, any_size):
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    assert number_rows(empty_df, ["step"]).count() == 0
    assert number_rows(empty_df, ["step"], ["grp"]).count() == 0
    assert (
        join_lookup(
            empty_df, empty_df.select("grp"), ["grp"], spread_by=["step"]
        ).count()
        == 0
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_inputs, skewed, how):
    facts_df = create_local_dataframe(spark, skewed, SCHEMA)
    lookup_df = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("g1", 3), (None, 4), ("other", 5)],
        "grp string, label int",
    )
    assert_rows(
        join_lookup(facts_df, lookup_df, ["grp"], how, spread_by=["step"]),
        facts_df.join(lookup_df, "grp", how),
    )


def test_join_distributes_hot_key_across_partitions(spark, large_inputs, skewed):
    facts_df = create_local_dataframe(spark, skewed, SCHEMA)
    joined_df = join_lookup(
        facts_df, facts_df.select("grp").distinct(), ["grp"], spread_by=["step"]
    )
    partition_assignments = joined_df.select("grp", F.spark_partition_id()).collect()
    assert len(hot_keys(facts_df, ["grp"])) == 2
    assert (
        len(
            {
                partition_id
                for group, partition_id in partition_assignments
                if group == "hot"
            }
        )
        > 1
    )


def test_join_distributes_duplicate_rows_across_partitions(spark, large_inputs):
    duplicates_df = spark.range(0, 800, numPartitions=8).select(
        (F.col("id") < 0).alias("grp")
    )
    joined_df = join_lookup(
        duplicates_df,
        create_local_dataframe(spark, [(False,)], "grp boolean"),
        ["grp"],
        spread_by=["grp"],
    )
    partition_ids = [
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    ]
    assert len(partition_ids) == 800
    assert len(set(partition_ids)) > 1


def test_lookup_of_unknown_size_is_measured_before_broadcast(spark):
    facts_df = spark.range(3_000_000).withColumn("grp", F.col("id") % 3)
    joined_df = join_lookup(
        facts_df, facts_df.groupBy("grp").count(), ["grp"], spread_by=["id"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_greatest_per_key_deduplicates_before_shuffle_and_ranks_nulls_lowest(spark):
    input_df = create_local_dataframe(
        spark, [("a", None, 9), ("a", 1, None), ("a", 1, 0), (None, None, None)], SCHEMA
    )
    deduplicated_df = greatest_per_key(input_df, ["grp"])
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)
    assert_rows(deduplicated_df, [("a", 1, 0), (None, None, None)])
