"""Tests that record jobs shuffle record values once per input table when broadcast joins are disabled."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from recordferry.operators import skew
from recordferry.plans.records import queries
from recordferry.plans.records.feed import by_file, colocated_changes, exclude_deletes
from recordferry.plans.records.layouts import (
    destinations,
    layout_columns,
    layout_tables,
)
from recordferry.plans.records.mapping import raw_rows, route_records
from recordferry.streaming.records import StreamedTables
from tests.support import (
    assert_rows,
    make_change_row,
    make_dictionary_row,
    get_physical_plan,
    table,
)

pytestmark = pytest.mark.usefixtures("large_inputs")


def count_value_shuffles(*dfs):
    """Count the shuffles in the DataFrames' physical plans that include record values in any representation."""
    exchange_inputs = [
        columns
        for df in dfs
        for columns in re.findall(r"\) Exchange\nInput (.*)", get_physical_plan(df))
    ]
    return sum(
        bool(re.search(r"field_pairs#|cells#|_values#|change_id#.*buf#", columns))
        for columns in exchange_inputs
    )


@pytest.fixture
def written(monkeypatch):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


@pytest.fixture
def dictionary(spark):
    price_overrides = {
        "sql_type": "decimal",
        "column_length": 5,
        "decimal_places": 2,
        "has_history_group": "Y",
    }
    columns = [
        make_dictionary_row("P", **price_overrides),
        make_dictionary_row("N", "T_REOCCUR", sql_type="int"),
    ]
    return table(
        spark,
        "data_dictionary",
        [*columns, make_dictionary_row("P", version_number=243)],
    )


@pytest.fixture
def layouts(dictionary):
    return layout_columns(dictionary, 242)


@pytest.fixture
def feed(spark):
    changes = [
        make_change_row(1, 1, ("N", "7"), ("N", "8")),
        make_change_row(2, 1, ("P", "1.5"), ("N", "x"), modification_count=2),
    ]
    return table(
        spark,
        "legacy_records",
        [*changes, changes[1], make_change_row(3, 2, ("P", "9"), file_source="G")],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("most_comparisons", [1, skew.MOST_COMPARISONS])
def test_colocated_join_matches_regular_join(spark, monkeypatch, how, most_comparisons):
    monkeypatch.setattr(skew, "MOST_COMPARISONS", most_comparisons)
    facts_df = spark.range(2000).selectExpr(
        "IF(id < 1500, 0, nullif(id % 300, 1)) AS g", "nullif(id % 4, 0) AS k", "id"
    )
    lookup_df = spark.range(600).selectExpr(
        "int(id DIV 3) AS g", "nullif(id % 3, 0) AS k", "id AS found"
    )
    joined_df = skew.join_lookup(
        skew.colocate(facts_df, ["g"], ["id"]),
        lookup_df,
        ["g", "k"],
        how,
        spread_by=["id"],
    )
    assert bool(skew.get_split_columns(joined_df)) == (most_comparisons > 1)
    assert_rows(
        joined_df.drop(skew.SPLIT_COLUMN), facts_df.join(lookup_df, ["g", "k"], how)
    )


def test_colocate_splits_skewed_group_and_is_noop_when_split_key_is_skewed(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    df = spark.range(4000).selectExpr("0 AS g", "id", "least(id, 3000) AS crowded")
    partition_sizes_df = (
        skew.colocate(df, ["g"], ["id"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 1000
    assert skew.colocate(df, ["g"], ["crowded"]) is df


def test_field_pairs_are_serialized_for_shuffle_only_when_lossless(spark, monkeypatch):
    serializable = [
        [],
        [("N", "7"), ("P", " 📦,\n"), ("N", "8")],
        [("", "")],
        [("N", None), ("N", ""), ("N", None)],
    ]
    unserializable = [
        [(None, None)],
        [("N", "1"), None],
        [("N", "a\x1fb")],
        [("\x1f", "")],
        [("N", "\x1e")],
        [("\x1e", "")],
    ]
    changes = [
        make_change_row(i, i, *pairs)
        for i, pairs in enumerate([*serializable, *unserializable])
    ]
    feed_df = table(
        spark,
        "legacy_records",
        [*changes, make_change_row(10, 10), make_change_row(11, 11, field_pairs=None)],
    )
    # Synthetic test value that is deliberately invalid UTF-8.
    invalid_utf8_expr = "array(named_struct('name', 'N', 'value', string(X'41FF')))"
    feed_df = feed_df.withColumn(
        "field_pairs", F.expr(f"IF(change_id = 10, {invalid_utf8_expr}, field_pairs)")
    )
    shuffle_inputs = []
    monkeypatch.setattr(
        "recordferry.plans.records.feed.by_file",
        lambda df: shuffle_inputs.append(df) or by_file(df),
    )
    colocated_df = colocated_changes(feed_df).drop(skew.SPLIT_COLUMN)
    binary_pairs = F.col("field_pairs").cast(
        "array<struct<name: binary, value: binary>>"
    )
    assert colocated_df.schema == feed_df.schema
    assert_rows(
        colocated_df.withColumn("field_pairs", binary_pairs),
        feed_df.withColumn("field_pairs", binary_pairs),
    )
    assert_rows(
        shuffle_inputs[0].filter("field_pairs IS NOT NULL").select("change_id"),
        [(n,) for n in range(4, 11)],
    )


def test_applying_batch_shuffles_values_once_and_keeps_latest_change(
    feed, layouts, store, written
):
    streamed_tables = StreamedTables(store)
    destinations_df = destinations(layout_tables(layouts))
    latest = [("T", 1, 2), ("T_REOCCUR", 1, 2)]
    for change_id, expected in [
        (1, [("T", 1, 1), ("T_REOCCUR", 1, 1), ("T_REOCCUR", 2, 1)]),
        (2, latest),
        (1, latest),
    ]:
        written.clear()
        streamed_tables.apply(
            feed.filter(f"change_id = {change_id}"),
            lambda df: raw_rows(route_records(exclude_deletes(df), destinations_df)),
        )
        assert count_value_shuffles(*written) == 1
        assert_rows(
            streamed_tables.rows().select("table_name", "occurrence", "change_id"),
            expected,
        )
