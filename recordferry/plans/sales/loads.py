"""Full and incremental loads of the sales store, with post-load validation checks."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions.keys import KEYS, PARTITION_KEY, ROW_KEY
from recordferry.operators.compare import ComparisonSide, diff_by_key
from recordferry.operators.frames import create_local_dataframe, union_all
from recordferry.operators.sketches import find_heavy_hitters
from recordferry.plans.sales import entities
from recordferry.plans.sales.entities import LAST_EDITED_COLUMN
from recordferry.sources.batches import BATCH_SIZE
from recordferry.sources.inputs import Tables
from recordferry.sources.keyed import KeyedStore, KeyedTable, LoadReport
from recordferry.workspace import save


class LoadSpec(NamedTuple):
    """The main source table of a keyed table and the function that builds its entities."""

    source: str
    entities: Callable[[Tables], DataFrame]


# Listed in dependency order, parent tables first.
LOAD_SPECS = {
    "customer_categories": LoadSpec("customer_categories", entities.category_entities),
    "customers": LoadSpec("trade_customers", entities.customer_entities),
    "orders": LoadSpec("trade_orders", entities.order_entities),
    "order_lines": LoadSpec("trade_order_lines", entities.line_entities),
}


def load_sales(
    tables: Tables, store: KeyedStore, names: Collection[str] = tuple(LOAD_SPECS)
) -> list[LoadReport]:
    """Upsert the selected tables, parents first. The load is idempotent, so a rerun completes an interrupted run.

    A customer, order or line whose parent has changed since an earlier load is kept only under the new parent.
    """
    if unknown := set(names) - set(LOAD_SPECS):
        raise ValueError(f"Unknown loads: {', '.join(sorted(unknown))}")
    selected_specs = {name: spec for name, spec in LOAD_SPECS.items() if name in names}
    return [
        store.load(
            name, spec.entities(tables), tables[spec.source].count(), may_move=True
        )
        for name, spec in selected_specs.items()
    ]


def summarize_store(store: KeyedStore, reports: Sequence[LoadReport]) -> DataFrame:
    """Return the rows read by each load and its table's current entity, partition and write batch counts."""

    def summarize_load(report: LoadReport) -> DataFrame:
        partition_sizes = (
            store[report.store_table].read().groupBy(PARTITION_KEY).count()
        )
        return partition_sizes.select(
            F.lit(report.store_table).alias("store_table"),
            F.lit(report.rows_read).cast("bigint").alias("rows_read"),
            F.sum("count").alias("entity_count"),
            F.count("*").alias("partition_count"),
            F.sum(F.ceil(F.col("count") / BATCH_SIZE)).alias("batch_count"),
        )

    return union_all(map(summarize_load, reports)).fillna(0)


def merge_order_extract(extract: DataFrame, orders: KeyedTable) -> DataFrame:
    """Merge an extract into the stored orders, and return the ``action`` taken for each order in it.

    An order is ``inserted``, ``updated``, ``ignored`` if the stored version is at least as recent, or ``moved``
    to another customer. A move deletes the old entity in the same write that inserts the new one.
    """
    incoming = entities.add_order_keys(entities.latest_orders(extract))
    if not orders.exists():
        orders.apply(incoming)
        return orders.read().select(ROW_KEY, F.lit("inserted").alias("action"))
    existing = save(orders.find(entities.add_order_keys(extract).select(ROW_KEY)))
    stored = entities.latest_orders(existing).select(
        "order_id", F.struct(PARTITION_KEY, LAST_EDITED_COLUMN).alias("stored")
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(
            F.col("stored")[LAST_EDITED_COLUMN] >= F.col(LAST_EDITED_COLUMN), "ignored"
        )
        .when(F.col("stored")[PARTITION_KEY] != F.col(PARTITION_KEY), "moved")
        .otherwise("updated")
    )
    classified = save(
        incoming.join(stored, "order_id", "left").select(
            *incoming.columns, action.alias("action")
        )
    )
    upserts = classified.filter("action != 'ignored'").drop("action")
    # Plain upserts may have left copies of an order in several customer partitions.
    new_keys = upserts.select(ROW_KEY, F.col(PARTITION_KEY).alias("home"))
    orders.apply(
        upserts,
        deleted=existing.join(new_keys, ROW_KEY).filter(
            F.col(PARTITION_KEY) != F.col("home")
        ),
    )
    return classified.select(ROW_KEY, "action")


def reconcile_orders(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """Return the order entities that are ``missing`` (extract only), ``left_over`` (store only) or ``stale``."""
    source = entities.add_order_keys(entities.latest_orders(extract))
    return diff_by_key(
        ComparisonSide(
            stored,
            F.col(LAST_EDITED_COLUMN),
            "stored_edited_when",
            only_here="left_over",
        ),
        ComparisonSide(
            source, F.col(LAST_EDITED_COLUMN), "source_edited_when", only_here="missing"
        ),
        KEYS,
        differs="stale",
    )


def compute_control_totals(store: KeyedStore) -> DataFrame:
    """Compute order count, line count, quantity and amount per stored customer, per category and overall.

    Each level is aggregated before joining to its parent, so every join is one-to-one however large a customer is.
    """
    amount = F.col("quantity") * F.col("unit_price").cast("decimal(18,2)")
    per_order = (
        store["order_lines"]
        .read()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(amount).alias("total_amount"),
        )
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("order_count", *per_order.columns[1:])
    ]
    orders = (
        store["orders"]
        .read()
        .join(per_order, "order_id", "left")
        .withColumn("order_count", F.lit(1))
    )
    per_customer = orders.groupBy(F.col(PARTITION_KEY).alias(ROW_KEY)).agg(*totals)

    def build_group(level: str, key: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), key.alias("group_key"))

    levels = {
        "customer": F.col(ROW_KEY),
        "category": F.col(PARTITION_KEY),
        "all": F.lit(""),
    }
    groups = F.array(*[build_group(level, key) for level, key in levels.items()])
    exploded = (
        store["customers"]
        .read()
        .select(KEYS)
        .join(per_customer, ROW_KEY, "left")
        .select("*", F.inline(groups))
    )
    grand_total_seed = create_local_dataframe(
        store.spark, [("all", "")], "level string, group_key string"
    )
    return (
        exploded.unionByName(grand_total_seed, allowMissingColumns=True)
        .groupBy("level", "group_key")
        .agg(*totals)
    )


def find_hot_partitions(
    tables: Tables, candidates: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values of each candidate partition key (``table.column``) with at least ``min_share`` of the rows."""

    def select_values(candidate: str) -> DataFrame:
        table, column = candidate.split(".")
        return tables[table].select(
            F.lit(candidate).alias("series"),
            F.col(column).cast("string").alias("value"),
        )

    return find_heavy_hitters(
        union_all(map(select_values, candidates)), min_share
    ).toDF("candidate", PARTITION_KEY, "row_estimate")
