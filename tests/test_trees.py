"""Test that tree nesting round-trips table rows and that nested arrays never exceed the page size."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from recordferry.operators.frames import create_local_dataframe
from recordferry.operators.nesting import Hierarchy, Level, flatten, nest
from recordferry.operators.trees import Tree, nest_tree, unnest_rows
from recordferry.workspace import save
from tests.support import assert_rows, get_physical_plan

ROW = "id int, up bigint, amount double"


def make_child_tree(item, *children):
    return Tree(item, ("id",), (("up", "id"),), ("id", "amount"), children)


SHOP_TREE = Tree(
    "shop",
    ("id",),
    children=(
        make_child_tree("invoice"),
        make_child_tree("order", make_child_tree("line"), make_child_tree("note")),
    ),
)


def longest_list(value):
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )
    return max(
        [len(value) if isinstance(value, list) else 0, *map(longest_list, children)]
    )


def expected_page_assignments(rows, page_size):
    """Return each item's rows with their root ID and page number appended (both None for orphans)."""
    root_ids = {"shop": {row[0]: row[0] for row in rows["shop"]}}
    assignments = {"shop": [(*row, row[0], 0) for row in rows["shop"]]}
    for *_, parent, tree in list(SHOP_TREE.paths())[1:]:
        child_counts, assignments[tree.item] = defaultdict(int), []
        for row in sorted(
            rows[tree.item],
            key=lambda row: [-1 if value is None else value for value in row[::2]],
        ):
            root_id = root_ids[parent.item].get(row[1]) if row[1] is not None else None
            assignments[tree.item].append(
                (
                    *row,
                    root_id,
                    None if root_id is None else child_counts[row[1]] // page_size,
                )
            )
            child_counts[row[1]] += 1
        root_ids[tree.item] = {row[0]: row[3] for row in assignments[tree.item]}
    return assignments


@pytest.mark.parametrize("page_size", [1, 3])
def test_every_row_is_nested_once_or_is_an_orphan(spark, any_size, page_size):
    rng = random.Random(page_size)

    def make_random_rows(ids, num_parents):
        return [
            (
                n,
                rng.choice([1, 1, None, 999, *range(num_parents)]),
                rng.choice([None, 0.5, 2.0]),
            )
            for n in ids
        ]

    rows = {
        "shop": make_random_rows(range(5), 0),
        "invoice": make_random_rows(range(20), 3),
        "order": [(1, 1, 1.0), *make_random_rows(range(2, 25), 3)],
    }
    rows |= {"line": make_random_rows([None, 1, 2, 3] * 20, 12), "note": []}
    documents_df, orphans = nest_tree(
        {item: create_local_dataframe(spark, rows[item], ROW) for item in rows},
        SHOP_TREE,
        page_size,
    )
    documents_df = save(documents_df)
    assert max(map(longest_list, documents_df.toArrow().to_pylist())) == page_size
    for item, expected in expected_page_assignments(rows, page_size).items():
        unnested_df = unnest_rows(documents_df, SHOP_TREE, item).select(
            "row.*", F.col("root.id").alias("root"), "page"
        )
        assert "Exchange" not in get_physical_plan(unnested_df)
        assert_rows(unnested_df, [row for row in expected if row[-1] is not None])
        assert_rows(
            orphans.get(item, []), [row[:3] for row in expected if row[-1] is None]
        )


def test_continuation_document_contains_only_ancestor_keys_and_its_page(spark):
    rows = {
        "shop": [(1, None, 9.0)],
        "invoice": [(5, 1, 1.0)],
        "order": [(2, 1, 8.0)],
        "note": [],
    }
    rows["line"] = [(2, 2, None), (1, 2, None)]
    documents_df = nest_tree(
        {item: create_local_dataframe(spark, rows[item], ROW) for item in rows},
        SHOP_TREE,
        1,
    ).documents
    assert documents_df.columns == [
        "continues",
        "page",
        "id",
        "up",
        "amount",
        "invoice",
        "order",
    ]
    assert_rows(
        documents_df,
        [
            (None, 0, 1, None, 9.0, [(5, 1, 1.0)], [(2, 1, 8.0, [(1, 2, None)], [])]),
            ("line", 1, 1, None, None, [], [(2, None, None, [(2, 2, None)], [])]),
        ],
    )


def test_large_order_is_paginated_and_distributed_across_tasks(spark, large_inputs):
    tree = Tree(
        "shop", ("id",), children=(make_child_tree("order", make_child_tree("line")),)
    )
    single_row_df = create_local_dataframe(spark, [(1, 1, 0.0)], ROW)
    lines_df = spark.range(200_000, numPartitions=4).selectExpr(
        "int(id) AS id", "1L AS up", "0D AS amount"
    )
    documents_df = save(
        nest_tree(
            {"shop": single_row_df, "order": single_row_df, "line": lines_df}, tree, 100
        ).documents
    )
    assert_rows(
        documents_df.selectExpr("size(order)", "size(order[0].line)"), [(1, 100)] * 2000
    )
    assert (
        max(
            row["count"]
            for row in documents_df.groupBy("_metadata.file_name").count().collect()
        )
        < 1000
    )
    stored_df = unnest_rows(documents_df, tree, "line").filter("page = row.id DIV 100")
    assert stored_df.select("row.id").distinct().count() == 200_000


def test_duplicate_parent_keys_do_not_duplicate_children(spark, any_size):
    rows = {
        "shop": [(1, 0, 1.0), (1, 0, 1.0), (2, 0, 1.0), (None, 0, 1.0)],
        "order": [(7, 2, 1.0), (7, 1, 2.0), (7, 1, 1.0)],
    }
    rows |= {
        "line": [(n, 7, None) for n in range(3)],
        "invoice": [(1, 1, None)],
        "note": [],
    }
    documents_df = save(
        nest_tree(
            {item: create_local_dataframe(spark, rows[item], ROW) for item in rows},
            SHOP_TREE,
            2,
        ).documents
    )
    for item in rows:
        assert_rows(
            unnest_rows(documents_df, SHOP_TREE, item).select("row.*"), rows[item]
        )
    assert_rows(
        unnest_rows(documents_df, SHOP_TREE, "line").select("root.id", "page"),
        [(1, 0), (1, 0), (1, 1)],
    )


def test_supports_arbitrary_column_names_and_types_with_composite_join_key(spark):
    column_names = [
        "page",
        "Continues",
        "part",
        "row",
        "parent",
        "serial",
        "_salt",
        "a.b`c",
    ]
    map_columns = [
        F.create_map(F.lit(name), F.lit(1)).alias(name) for name in column_names
    ]
    parent_df = spark.sql("VALUES (1Y, 'x'), (1Y, 'y') AS t(`n.1`, code)").select(
        "*", *map_columns
    )
    child_df = spark.sql(
        "VALUES (1L, 'y'), (1L, 'y'), (257L, 'x') AS t(n, `code.`)"
    ).select("*", *map_columns)
    tree = Tree(
        "whole",
        children=(
            Tree("part", link=(("n", "n.1"), ("code.", "code")), order=("page",)),
        ),
    )
    documents_df, orphans = nest_tree({"whole": parent_df, "part": child_df}, tree, 1)
    assert documents_df.columns == ["_continues", "_page", *parent_df.columns, "_part"]
    assert_rows(unnest_rows(documents_df, tree, "whole").select("row.*"), parent_df)
    assert_rows(
        unnest_rows(documents_df, tree, "part").select("row.*"),
        child_df.filter("n = 1"),
    )
    assert_rows(orphans["part"], child_df.filter("n > 1"))
    assert_rows(
        nest_tree({"whole": parent_df}, replace(tree, children=())).documents, parent_df
    )


def test_unpaginated_hierarchy_allows_column_named_page(spark):
    tables = {
        "book": spark.sql("SELECT 1 AS book_id, 77 AS page"),
        "mark": spark.sql("SELECT 1 AS book_id, 2 AS mark_id"),
    }
    hierarchy = Hierarchy(
        (Level("book", "book_id", ("page",)), Level("mark", "mark_id", ())), "book"
    )
    assert_rows(flatten(nest(tables, hierarchy), hierarchy), [(1, 77, 2)])
