"""Incrementally update orders and order lines from streams of extracts.

Updates can arrive arbitrarily late, so no watermark could safely evict join or deduplication state. The
stored tables serve as the state instead, and the latest version is kept regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordferry.functions.keys import KEYS, entity_keys
from recordferry.operators.skew import salted_join
from recordferry.plans.sales.entities import (
    LAST_EDITED_COLUMN,
    add_order_keys,
    latest_lines,
)
from recordferry.sources.keyed import KeyedStore, KeyedTable
from recordferry.streaming.arrivals import Run
from recordferry.workspace import save

MATCHED_LINES = "matched_lines"
ORDER_DETAILS = ["customer_id", "expected_delivery_date"]


def upsert_orders(
    orders: DataFrame, table: KeyedTable, stream_config: Run
) -> StreamingQuery:
    """Upsert orders, keeping the latest version per customer and order."""
    return stream_config.start(
        add_order_keys(orders),
        lambda batch_df: table.apply(table.newer(batch_df, [LAST_EDITED_COLUMN])),
    )


def _key_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Key rows by ``id_column`` only, so that a row's key is stable when its parent changes."""
    return df.select(*entity_keys(F.col(id_column), F.lit("")), "*")


def apply_orders_and_lines(
    orders: DataFrame, lines: DataFrame, store: KeyedStore
) -> None:
    """Upsert the orders, then join the incoming lines and those orders' stored lines to the latest order details."""
    orders_table = store["known_orders"]
    matched_table = store.table(MATCHED_LINES, searchable=["order_id"])
    orders_table.apply(
        orders_table.newer(_key_by_id(orders, "order_id"), [LAST_EDITED_COLUMN])
    )

    affected_lines = _key_by_id(lines, "order_line_id")
    if matched_table.exists():
        stored_order_lines = matched_table.find(orders.select("order_id"))
        affected_lines = affected_lines.unionByName(
            matched_table.lookup(affected_lines)
            .unionByName(stored_order_lines)
            .select(*affected_lines.columns)
        )
    affected_lines = save(latest_lines(affected_lines))

    order_keys = _key_by_id(affected_lines.select("order_id").distinct(), "order_id")
    order_details = orders_table.lookup(order_keys).select(
        "order_id", F.lit("matched").alias("status"), *ORDER_DETAILS
    )
    matched_table.apply(
        salted_join(
            affected_lines, order_details, ["order_id"], "left", ["order_line_id"]
        ).fillna({"status": "waiting"})
    )


def match_order_lines(
    orders: DataFrame, lines: DataFrame, store: KeyedStore, stream_config: Run
) -> StreamingQuery:
    """Continuously join each line to the latest version of its order, regardless of which arrives first."""
    order_struct = F.struct("order_id", *ORDER_DETAILS, LAST_EDITED_COLUMN).alias(
        "order"
    )
    line_struct = F.struct(
        "order_line_id", "order_id", "quantity", LAST_EDITED_COLUMN
    ).alias("line")
    combined_df = orders.select(order_struct).unionByName(
        lines.select(line_struct), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame) -> None:
        materialized_df = save(batch_df)
        join_inputs = [
            materialized_df.filter(F.col(side).isNotNull()).select(f"{side}.*")
            for side in ("order", "line")
        ]
        apply_orders_and_lines(*join_inputs, store)

    return stream_config.start(combined_df, process_batch)


def read_matched_lines(store: KeyedStore) -> DataFrame:
    """Return all stored lines, with status ``matched``, or ``waiting`` if the order has not arrived yet."""
    lines = store[MATCHED_LINES].read().drop(*KEYS)
    return lines.select(
        "order_line_id", "order_id", "quantity", "status", *ORDER_DETAILS
    )
