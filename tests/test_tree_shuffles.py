"""Test that row values are shuffled a fixed number of times regardless of tree depth."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from recordferry.operators import skew, trees
from recordferry.operators.contract_loads import load_with_contract
from recordferry.operators.contracts import CONTRACT_SCHEMA, Attribute
from recordferry.operators.frames import create_local_dataframe
from recordferry.operators.ordering import groups_fit_tasks
from recordferry.operators.trees import Tree, nest_tree, unnest_rows
from tests.support import assert_rows, get_physical_plan
from tests.test_contract_loads import NOW, key, link
from tests.test_trees import ROW, make_child_tree


@pytest.fixture
def plans(monkeypatch):
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return captured_plans


def test_nest_tree_saves_each_table_once_and_builds_documents_in_one_shuffle(
    spark, large_inputs, plans
):
    tree = Tree(
        "a",
        ("id",),
        children=(make_child_tree("b", make_child_tree("c", make_child_tree("d"))),),
    )
    rows = [(1, 1, 0.5)]
    documents_df = nest_tree(
        {item: create_local_dataframe(spark, rows, ROW) for item in "abcd"}, tree
    ).documents
    assert len(plans) == 4
    assert len(re.findall(r"\) Exchange", get_physical_plan(documents_df))) == 1
    assert_rows(unnest_rows(documents_df, tree, "d").select("row.*"), rows)


def test_shuffles_never_include_both_raw_and_stored_rows(spark, large_inputs, plans):
    tree = Tree("a", ("id",), children=(make_child_tree("b"),))
    tables = {
        "a": create_local_dataframe(spark, [(1, 0, 0.0)], ROW),
        "b": create_local_dataframe(spark, [(1, 1, 2.0), (2, 9, 3.0)], ROW),
    }
    documents_df, orphans = nest_tree(
        tables, tree, stored_as={"b": ["id", "up", F.expr("string(amount) AS amount")]}
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    assert not any(
        "given#" in columns and "row#" in columns for columns in shuffle_inputs
    )
    assert_rows(unnest_rows(documents_df, tree, "b").select("row.*"), [(1, 1, "2.0")])
    assert_rows(orphans["b"], [(2, 9, 3.0)])


@pytest.mark.parametrize("other_orders", [0, 1000])
def test_duplicate_keys_are_detected_during_parent_join(
    spark, large_inputs, plans, tmp_path, other_orders
):
    attributes = [
        key("order"),
        key("line"),
        link("line", "order")._replace(key_position=2),
    ]
    contract_df = create_local_dataframe(
        spark,
        [*attributes, Attribute("line", 3, "fault", "Integer", 1)],
        CONTRACT_SCHEMA,
    )
    other_order_ids = range(10, 10 + other_orders)
    rejected_rows = [
        (None, "1", "1", "missing"),
        (None, "1", "1", "missing"),
        ("1", "1", "256", "duplicate_key"),
        ("01", "+1", "1", "duplicate_key"),
        ("1", None, "1", "duplicate_key"),
        ("1", None, "2", "duplicate_key"),
        ("3", "1", "256", "wrong_type"),
        ("1", "x", "1", "wrong_type"),
        ("1", "y", "1", "wrong_type"),
        ("1", "2", "1", "orphan"),
        ("2", None, "1", "orphan"),
    ]
    valid_rows = [
        (2, 1, 7, 0),
        (4, 1, 7, 0),
        (5, 1, 7, 1),
        *[(1, order_id, 7, 0) for order_id in other_order_ids],
    ]
    lines = [row[:3] for row in rejected_rows] + [
        tuple(map(str, row[:3])) for row in valid_rows
    ]
    tables = {
        "order": create_local_dataframe(
            spark, [(order_id,) for order_id in (1, *other_order_ids)], "id int"
        ),
        "line": create_local_dataframe(
            spark, lines, "id string, up string, fault string"
        ),
    }
    result = load_with_contract(tables, contract_df, tmp_path, NOW, "run", 2)
    assert_rows(result.quarantine["line"], rejected_rows)
    assert_rows(result.rows("line").select("row.*", "page"), valid_rows)
    # Without other orders the data is skewed: the first order has too large a share of the lines for one task.
    if other_orders:
        assert (
            sum(
                "given#" in columns
                for columns in re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
            )
            == 1
        )


def test_document_partition_count_scales_with_row_count(
    spark, large_inputs, monkeypatch
):
    monkeypatch.setattr(trees, "PARTS_PER_TASK", 250)
    df = spark.range(2000).selectExpr("id", "id AS up", "0D AS amount")
    documents_df = nest_tree(
        {"a": df, "b": df}, Tree("a", ("id",), children=(make_child_tree("b"),))
    ).documents
    assert documents_df.rdd.getNumPartitions() == 16


def test_groups_fit_tasks_skips_per_key_counts_for_uniform_groups(
    spark, large_inputs, monkeypatch
):
    df = spark.range(4000).selectExpr("id", "least(id, 3700) AS crowded")
    assert not groups_fit_tasks(df, ["crowded"])
    monkeypatch.setattr(skew, "hot_keys", None)
    assert groups_fit_tasks(df, ["id"])
    assert groups_fit_tasks(df.filter("id < 0"), ["id"])
