"""Relationships between sales rows: foreign keys, backorder chains and billing hierarchies."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.operators.frames import union_all
from recordferry.operators.graphs import follow_links
from recordferry.operators.skew import join_lookup, salted_join
from recordferry.plans.sales.entities import (
    latest_lines,
    latest_orders,
    select_category_names,
)
from recordferry.sources.inputs import Tables
from recordferry.workspace import save


class Relation(NamedTuple):
    """A foreign key from a hierarchy item to an input table."""

    name: str
    children: str
    child_id: str
    link: str
    parents: str
    parent_id: str


CATEGORY_ID = "customer_category_id"
RELATIONS = (
    Relation(
        "customer_category",
        "customers",
        "customer_id",
        CATEGORY_ID,
        "customer_categories",
        CATEGORY_ID,
    ),
    Relation(
        "customer_city",
        "customers",
        "customer_id",
        "delivery_city_id",
        "cities",
        "city_id",
    ),
    Relation(
        "order_customer",
        "orders",
        "order_id",
        "customer_id",
        "trade_customers",
        "customer_id",
    ),
    Relation(
        "line_order", "lines", "order_line_id", "order_id", "trade_orders", "order_id"
    ),
)


def build_hierarchy_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return the current rows for each item in the sales hierarchy."""
    return {
        "categories": select_category_names(tables),
        "customers": tables["trade_customers"],
        "orders": latest_orders(tables["trade_orders"]),
        "lines": latest_lines(tables["trade_order_lines"]),
    }


def orphans(tables: Tables) -> DataFrame:
    """Find rows with no matching parent or lookup row, per ``relation``. Null foreign keys count as orphans."""
    hierarchy_tables = build_hierarchy_tables(tables)

    def find_orphans(relation: Relation) -> DataFrame:
        links = (
            hierarchy_tables[relation.children]
            .select(relation.child_id, relation.link)
            .toDF("child_id", "parent_id")
        )
        parent_ids = (
            tables[relation.parents]
            .select(F.col(relation.parent_id).alias("parent_id"))
            .distinct()
        )
        unmatched = salted_join(
            links, parent_ids, ["parent_id"], "left_anti", ["child_id"]
        )
        return unmatched.select(
            F.lit(relation.name).alias("relation"), "child_id", "parent_id"
        )

    return union_all(map(find_orphans, RELATIONS))


def _filter_links(nodes: DataFrame, how: str) -> DataFrame:
    """Return the links whose target exists (``left_semi``) or is missing (``left_anti``)."""
    existing = nodes.select(F.col("node").alias("target"))
    return salted_join(
        nodes.dropna(subset="target"), existing, ["target"], how, ["node"]
    )


def _resolve_chain_ends(nodes: DataFrame) -> DataFrame:
    """Return the last existing node (``end``) in each node's chain and the ``hops`` to it, or nulls for a cycle."""
    paths = follow_links(_filter_links(nodes, "left_semi")).select(
        "node", F.struct("end", "hops").alias("walk")
    )
    zero_hop_path = F.struct(
        F.col("node").alias("end"), F.lit(0).cast("bigint").alias("hops")
    )
    resolved = nodes.join(paths, "node", "left").withColumn(
        "walk", F.coalesce("walk", zero_hop_path)
    )
    return resolved.select(
        "node", "walk.end", F.col("walk.hops").cast("int").alias("hops")
    )


def resolve_backorder_chains(extract: DataFrame) -> DataFrame:
    """Classify each order's backorder chain as ``complete``, ``dangling`` or ``loop``, and find its final order."""
    nodes = save(
        latest_orders(extract)
        .select("order_id", "backorder_order_id")
        .toDF("node", "target")
    )
    dangling = _filter_links(nodes, "left_anti").select(
        F.col("node").alias("end"), F.lit(True).alias("dangles")
    )
    chain_ends = join_lookup(
        _resolve_chain_ends(nodes), dangling, ["end"], "left", spread_by=["node"]
    )
    outcome = (
        F.when(F.col("end").isNull(), "loop")
        .when(F.col("dangles"), "dangling")
        .otherwise("complete")
    )
    return chain_ends.select("node", outcome, "end", "hops").toDF(
        "order_id", "outcome", "final_order_id", "hops"
    )


def resolve_billing_roots(customers: DataFrame) -> DataFrame:
    """Return each customer's root bill-to customer, its depth and the number of customers sharing that root."""
    parent_id = F.nullif("bill_to_customer_id", "customer_id")
    roots = save(
        _resolve_chain_ends(
            customers.select("customer_id", parent_id).toDF("node", "target")
        )
    )
    family_sizes = roots.groupBy("end").agg(F.count("*").alias("family_size"))
    families = salted_join(roots, family_sizes, ["end"], "left", ["node"]).select(
        "node", "end", "hops", "family_size"
    )
    return families.toDF("customer_id", "root_customer_id", "depth", "family_size")
