"""Entry points that run the sales jobs on a directory of input tables with default settings."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions.keys import KEYS
from recordferry.operators import contracts, nesting
from recordferry.operators.frames import create_local_dataframe, union_all
from recordferry.plans.sales import entities, loads, relations
from recordferry.plans.sales.contract import (
    COMPOSITE_KEYS,
    HIERARCHY,
    WAREHOUSE_LINES,
    sales_contract,
)
from recordferry.plans.sales.entities import LAST_EDITED_COLUMN
from recordferry.sources.batches import BatchWriter, write_batches, dry_run
from recordferry.sources.datasets import Dataset
from recordferry.sources.exports import export_in_order
from recordferry.sources.inputs import InputFolder, read_table
from recordferry.sources.keyed import KeyedStore
from recordferry.workspace import run_concurrently

PARTITION_KEY_CANDIDATES = (
    "trade_orders.customer_id",
    "trade_order_lines.order_id",
    "trade_order_lines.stock_item_id",
    "legacy_records.file_source",
)


def _load_store(spark: SparkSession, data_dir: str, *names: str) -> KeyedStore:
    store = KeyedStore.scratch(spark)
    loads.load_sales(InputFolder(spark, data_dir), store, names)
    return store


def load_sales_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four sales tables, reload them to simulate a restart, and summarize the store."""
    store = _load_store(spark, data_dir, *loads.LOAD_SPECS)
    return loads.summarize_store(
        store, loads.load_sales(InputFolder(spark, data_dir), store)
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four sales tables and return the number of rows read and written for each."""
    reports = loads.load_sales(InputFolder(spark, data_dir), KeyedStore.scratch(spark))
    return create_local_dataframe(
        spark, reports, "store_table string, rows_read bigint, rows_written bigint"
    )


def load_customer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer categories."""
    return _load_store(spark, data_dir, "customer_categories")[
        "customer_categories"
    ].read()


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers with their category and city names."""
    return _load_store(spark, data_dir, "customers")["customers"].read()


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest state of every order."""
    return _load_store(spark, data_dir, "orders")["orders"].read()


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest state of every order line."""
    return _load_store(spark, data_dir, "order_lines")["order_lines"].read()


def entity_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add entity keys to every row of the orders extract, without deduplicating."""
    return entities.add_order_keys(read_table(spark, data_dir, "trade_orders"))


def storage_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add entity keys to every row of the order lines extract and cast to storage types."""
    return entities.add_order_line_keys(
        read_table(spark, data_dir, "trade_order_lines")
    )


def denormalize_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category and delivery city of each customer that has both."""
    customers = entities.enrich_customers(InputFolder(spark, data_dir))
    return customers.select(
        "customer_id", "customer_name", "category_name", "city_name"
    )


def entity_partition_scan(
    spark: SparkSession, data_dir: str, partition: str | None = None
) -> DataFrame:
    """Load the orders and scan one customer's partition, defaulting to the largest."""
    orders = _load_store(spark, data_dir, "orders")["orders"]
    partition_key = orders.largest_partition() if partition is None else partition
    return orders.read(partition_key).select(
        *KEYS, "order_date", "comments", LAST_EDITED_COLUMN
    )


def entity_batch_write(
    spark: SparkSession, data_dir: str, writer: BatchWriter = dry_run
) -> DataFrame:
    """Send orders and order lines to ``writer`` and list the batches written."""

    def write_table(name: str) -> DataFrame:
        batches = write_batches(
            loads.LOAD_SPECS[name].entities(InputFolder(spark, data_dir)), writer
        )
        return batches.select(F.lit(name).alias("store_table"), "*")

    return union_all(run_concurrently(spark, write_table, ("orders", "order_lines")))


def ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders to files in key order."""
    orders = entities.order_entities(InputFolder(spark, data_dir)).select(
        *KEYS, "order_date"
    )
    return export_in_order(orders, KEYS, Dataset.scratch(spark, "export"))


def hierarchy_nest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested document per customer, containing its orders and their lines."""
    tables = relations.build_hierarchy_tables(InputFolder(spark, data_dir))
    documents = Dataset.scratch(spark, "documents")
    documents.replace(nesting.nest(tables, HIERARCHY))
    return documents.read(
        HIERARCHY.document_schema({item: df.schema for item, df in tables.items()})
    )


def hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer documents, then read them back and flatten them into rows."""
    return nesting.flatten(hierarchy_nest(spark, data_dir), HIERARCHY).drop(
        "customer_name"
    )


def hierarchy_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows that loading and nesting would drop because their parent is missing."""
    return relations.orphans(InputFolder(spark, data_dir))


def hierarchy_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store and compute control totals by customer, by category and overall."""
    return loads.compute_control_totals(_load_store(spark, data_dir, *loads.LOAD_SPECS))


def backorder_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order to the final order in its backorder chain."""
    return relations.resolve_backorder_chains(
        read_table(spark, data_dir, "trade_orders")
    )


def bill_to_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer to its root bill-to customer."""
    return relations.resolve_billing_roots(
        read_table(spark, data_dir, "trade_customers")
    )


def contract_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three extracts against the sales contract and write the violations."""
    contract = sales_contract(spark)
    violations = union_all(
        contracts.find_violations(
            read_table(spark, data_dir, item), contracts.get_attributes(contract, item)
        )
        .select(F.lit(item), "*")
        .toDF(
            "table_name", "parent_id", "row_id", "column_name", "violation", "row_count"
        )
        for item in COMPOSITE_KEYS
    )
    return Dataset.scratch(spark, "violations").replace(violations)


def contract_defaults(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Apply the warehouse contract's defaults and generated columns to the order lines."""
    lines = entities.latest_lines(read_table(spark, data_dir, "trade_order_lines"))
    attributes = contracts.get_attributes(sales_contract(spark), WAREHOUSE_LINES)
    return contracts.with_defaults(
        lines,
        attributes,
        ["order_line_id"],
        run_time,
        uuid.uuid4().hex,
        fill_nulls=True,
    )


def approx_hot_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which values of each candidate partition key would receive at least 1% of the writes."""
    return loads.find_hot_partitions(
        InputFolder(spark, data_dir), PARTITION_KEY_CANDIDATES
    )
