"""With broadcast joins disabled, keyed table shuffles scale with the changed rows rather than the table size."""

import pytest
from pyspark.sql import functions as F

from recordferry.operators import bloom
from recordferry.sources.datasets import Dataset
from recordferry.sources.keyed import KeyedTable
from tests.support import assert_rows, get_physical_plan, count_shuffled_rows

STORED_ROW_COUNT = 60_000


def entities(ids_df, value):
    return ids_df.selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 500)) AS partition_key",
        "string(id) AS row_key",
        f"{value} AS a",
    )


@pytest.fixture
def table(spark, large_inputs, store):
    store["t"].apply(entities(spark.range(STORED_ROW_COUNT), 0))
    return store["t"]


@pytest.mark.parametrize(
    "count, most_cells, most_strays",
    [(0, 8, 0), (30_000, bloom.MAX_CELLS, 300), (3000, 8, 57_000)],
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives_until_saturated(
    spark, monkeypatch, count, most_cells, most_strays
):
    monkeypatch.setattr(bloom, "MAX_CELLS", most_cells)
    filtered_df = spark.range(60_000).filter(
        bloom.build_bloom_filter(spark.range(count), count)
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(F.col("id") < count), F.count_if(F.col("id") >= count)
    ).first()
    assert true_positives == count and false_positives <= most_strays


def test_read_after_sparse_changes_shuffles_small_fraction_of_table(spark, table):
    table.upsert(entities(spark.range(0, STORED_ROW_COUNT + 500, 100), 1))
    table.apply(deleted=entities(spark.range(0, STORED_ROW_COUNT, 250), 0))
    expected = [
        (str(n), int(n % 100 == 0))
        for n in range(STORED_ROW_COUNT + 500)
        if (n % 250 if n < STORED_ROW_COUNT else n % 100 == 0)
    ]
    assert_rows(table.read().drop("partition_key"), expected)
    assert count_shuffled_rows(table.read()) < STORED_ROW_COUNT / 15
    assert count_shuffled_rows(table.read("hot")) < STORED_ROW_COUNT / 30

    table.compact()
    assert "Join" not in get_physical_plan(table.read())
    assert_rows(table.read().drop("partition_key"), expected)


@pytest.mark.parametrize("step", [30_000, 100])
def test_insert_looks_up_only_potentially_conflicting_keys(
    spark, table, tmp_path, monkeypatch, step
):
    lookup_results = []
    original_lookup = KeyedTable.lookup
    monkeypatch.setattr(
        KeyedTable,
        "lookup",
        lambda *args: lookup_results.append(original_lookup(*args))
        or lookup_results[-1],
    )
    monkeypatch.delattr(KeyedTable, "read")
    status_df = table.insert(
        entities(spark.range(0, STORED_ROW_COUNT + 1, step), 1),
        Dataset(spark, tmp_path / "conflicts"),
    )
    assert_rows(
        status_df.groupBy("status").count(),
        [("exists", STORED_ROW_COUNT // step), ("accepted", 1)],
    )
    (existing_df,) = lookup_results
    assert count_shuffled_rows(existing_df) < STORED_ROW_COUNT / 15
    assert "In(row_key" in get_physical_plan(existing_df) or step == 100
