from dataclasses import replace
from decimal import Decimal

import pytest

from recordferry.operators import nesting
from recordferry.operators.frames import create_local_dataframe
from recordferry.operators.nesting import flatten, nest
from recordferry.plans.sales import loads, relations
from recordferry.plans.sales.contract import HIERARCHY
from recordferry.plans.sales.entities import add_order_keys
from tests.support import assert_rows, make_input_tables, make_order_line, order, table


@pytest.fixture(scope="module")
def sales(spark):
    customers = [
        {
            "customer_id": 1,
            "customer_category_id": 5,
            "delivery_city_id": 8,
            "credit_limit": Decimal(0),
        },
        {"customer_id": 2, "customer_category_id": 5, "delivery_city_id": 8},
        {"customer_id": 3, "customer_category_id": 6},
    ]
    order_lines = [
        make_order_line(1, 2, 1, quantity=-2, unit_price=Decimal("0.5")),
        make_order_line(2, 2, 1, quantity=7),
        make_order_line(3, 99, 1),
    ]
    return make_input_tables(
        spark,
        customer_categories=[
            {"customer_category_id": 5, "customer_category_name": "Shop"}
        ],
        cities=[{"city_id": 8, "city_name": "Town"}],
        trade_customers=customers,
        trade_orders=[
            order(1, 2, 1),
            *[order(order_id, 1, 2) for order_id in (1, 2, 10)] * 2,
            order(4, 99, 1),
        ],
        trade_order_lines=order_lines,
    )


def test_loads_report_row_counts_and_control_totals_reconcile(sales, store):
    reports = loads.load_sales(sales, store)
    assert reports == [
        ("customer_categories", 1, 1),
        ("customers", 3, 2),
        ("orders", 8, 4),
        ("order_lines", 3, 3),
    ]
    assert_rows(
        store["customers"].read().select("row_key", "credit_limit"),
        [("1", "0.00"), ("2", None)],
    )
    groups = [("customer", "1"), ("category", "5"), ("all", "")]
    expected_totals = [(*group, 3, 2, 5, -1) for group in groups]
    assert_rows(
        loads.compute_control_totals(store),
        [*expected_totals, ("customer", "2", 0, 0, 0, 0)],
    )


def test_empty_sources_produce_zero_counts_and_totals(spark, store):
    reports = loads.load_sales(make_input_tables(spark), store)
    assert_rows(
        loads.summarize_store(store, reports),
        [(name, 0, 0, 0, 0) for name in loads.LOAD_SPECS],
    )
    assert_rows(loads.compute_control_totals(store), [("all", "", 0, 0, 0, 0)])


def test_rejects_unknown_load_name(sales, store):
    with pytest.raises(ValueError, match="invoices"):
        loads.load_sales(sales, store, ["orders", "invoices"])


def test_order_merge_reports_actions_and_is_idempotent(spark, store):
    orders_table = store["orders"]
    first_extract_df = table(
        spark, "trade_orders", [order(order_id, 1, 5) for order_id in (1, 2, 3, 4)]
    )
    second_extract_df = table(
        spark,
        "trade_orders",
        [order(1, 2, 6), order(2, 1, 6), order(3, 2, 4), order(5, 1, 1)],
    )
    loads.merge_order_extract(first_extract_df, orders_table)
    actions_df = loads.merge_order_extract(second_extract_df, orders_table)
    assert_rows(
        actions_df,
        [("1", "moved"), ("2", "updated"), ("3", "ignored"), ("5", "inserted")],
    )
    for replayed_df in (first_extract_df, second_extract_df):
        assert {
            row.action
            for row in loads.merge_order_extract(replayed_df, orders_table).collect()
        } == {"ignored"}
    assert (
        loads.reconcile_orders(
            orders_table.read(), first_extract_df.union(second_extract_df)
        ).count()
        == 0
    )


def test_newer_update_deduplicates_order_across_customers(spark, store):
    orders_table = store["orders"]
    orders_table.upsert(
        add_order_keys(
            table(
                spark,
                "trade_orders",
                [order(1, customer_id, customer_id) for customer_id in (1, 2, 3)],
            )
        )
    )
    assert_rows(
        loads.merge_order_extract(
            table(spark, "trade_orders", [order(1, 2, 9)]), orders_table
        ),
        [("1", "moved")],
    )
    assert_rows(orders_table.read().select("partition_key", "row_key"), [("2", "1")])


def test_documents_are_paginated_in_key_order_and_keep_childless_parents(
    any_size, sales
):
    documents_df = nest(
        relations.build_hierarchy_tables(sales), replace(HIERARCHY, page_size=2)
    )
    expected_lines = [(1, None, -2, Decimal("0.5")), (2, None, 7, None)]
    assert_rows(
        documents_df.drop("customer_name"),
        [
            (1, 0, "Shop", [(1, None, []), (2, None, expected_lines)]),
            (1, 1, "Shop", [(10, None, [])]),
            (2, 0, "Shop", []),
            (3, 0, None, []),
        ],
    )


def test_nest_and_flatten_round_trip_from_root_level(sales):
    hierarchy = replace(HIERARCHY, start="categories", page_size=1)
    flattened_df = flatten(
        nest(relations.build_hierarchy_tables(sales), hierarchy), hierarchy
    )
    assert_rows(
        flattened_df.select("customer_id", "order_id", "order_line_id"),
        [(1, 1, None), (1, 2, 1), (1, 2, 2), (1, 10, None), (2, None, None)],
    )


def test_classifies_backorder_chains_as_complete_dangling_or_loop(spark):
    backorder_links = {1: 2, 2: None, 3: 4, 4: 99, 5: 5, 6: 5}
    order_rows = [order(2, 1, 1, backorder_order_id=1)]
    order_rows += [
        order(order_id, 1, 2, backorder_order_id=backorder_id)
        for order_id, backorder_id in backorder_links.items()
    ]
    assert_rows(
        relations.resolve_backorder_chains(table(spark, "trade_orders", order_rows)),
        [
            (1, "complete", 2, 1),
            (2, "complete", 2, 0),
            (3, "dangling", 4, 1),
            (4, "dangling", 4, 0),
            (5, "loop", None, None),
            (6, "loop", None, None),
        ],
    )


def test_reload_keeps_moved_entities_only_under_new_parent(spark, store):
    def make_extract(day, parent_id):
        return make_input_tables(
            spark,
            customer_categories=[
                {"customer_category_id": category_id} for category_id in (1, 2)
            ],
            cities=[{"city_id": 8}],
            trade_customers=[
                {
                    "customer_id": n,
                    "customer_category_id": parent_id,
                    "delivery_city_id": 8,
                }
                for n in (1, 2)
            ],
            trade_orders=[order(1, 1, day), order(2, parent_id, day)],
            trade_order_lines=[
                make_order_line(5, parent_id, day, quantity=1, unit_price=Decimal(10))
            ],
        )

    loads.load_sales(make_extract(1, 1), store)
    reports = loads.load_sales(make_extract(2, 2), store)
    assert [report.rows_written for report in reports] == [2, 2, 2, 1]
    assert_rows(
        store["orders"].read().select("partition_key", "row_key"),
        [("1", "1"), ("2", "2")],
    )
    assert_rows(
        store["order_lines"].read().select("partition_key", "row_key"), [("2", "5")]
    )
    assert_rows(
        loads.compute_control_totals(store).filter("level = 'all'"),
        [("all", "", 2, 1, 1, Decimal(10))],
    )


def test_nesting_filters_orphaned_lines_before_aggregation(
    spark, large_inputs, monkeypatch
):
    order_lines = [(n, [1, 2, 99][n % 3], None, None, None) for n in range(90)]
    schema = "order_line_id int, order_id int, stock_item_id int, quantity int, unit_price int"
    hierarchy_tables = {
        "categories": create_local_dataframe(
            spark, [], "customer_category_id int, category_name string"
        ),
        "customers": create_local_dataframe(
            spark,
            [(1, 1, "A")],
            "customer_id int, customer_category_id int, customer_name string",
        ),
        "orders": create_local_dataframe(
            spark,
            [(1, 1, None), (2, 77, None)],
            "order_id int, customer_id int, order_date date",
        ),
        "lines": create_local_dataframe(spark, order_lines, schema),
    }
    aggregated_order_ids = set()
    original_lists = nesting._lists

    def lists_spy(df, *args):
        aggregated_order_ids.update(row.order_id for row in df.collect())
        return original_lists(df, *args)

    monkeypatch.setattr(nesting, "_lists", lists_spy)
    assert flatten(nest(hierarchy_tables, HIERARCHY), HIERARCHY).count() == 30
    assert aggregated_order_ids == {1}
