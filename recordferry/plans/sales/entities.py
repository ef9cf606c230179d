"""Transformations from sales tables to keyed entities, partitioned by parent ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from recordferry.functions.keys import entity_keys
from recordferry.operators.dedupe import greatest_per_key
from recordferry.operators.skew import join_lookup
from recordferry.sources.inputs import Tables

LAST_EDITED_COLUMN = "last_edited_when"
CATEGORY_PARTITION = "SALES"

CUSTOMER_PROPERTIES = (
    "customer_name",
    "bill_to_customer_id",
    "customer_category_id",
    "category_name",
    "buying_group_id",
    "primary_contact_person_id",
    "delivery_method_id",
    "credit_limit",
    "account_opened_date",
    "standard_discount_percentage",
    "is_statement_sent",
    "is_on_credit_hold",
    "payment_days",
    "phone_number",
    "website_url",
    "delivery_address_line1",
    "delivery_address_line2",
    "city_name",
    "delivery_postal_code",
    "postal_address_line1",
    "postal_address_line2",
    "postal_postal_code",
)


def latest_orders(extract: DataFrame) -> DataFrame:
    """Return the latest version of each order."""
    return greatest_per_key(extract, ["order_id"], [LAST_EDITED_COLUMN])


def latest_lines(extract: DataFrame) -> DataFrame:
    """Return the latest version of each order line."""
    return greatest_per_key(extract, ["order_line_id"], [LAST_EDITED_COLUMN])


def cast_decimals_to_string(df: DataFrame) -> DataFrame:
    """Cast decimals to strings, preserving scale and nulls, since table stores have no exact decimal type."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("string") for name in decimal_columns}
    )


def add_order_keys(orders: DataFrame) -> DataFrame:
    """Add the partition key (customer ID) and row key (order ID)."""
    return orders.select(*entity_keys(F.col("customer_id"), F.col("order_id")), "*")


def add_order_line_keys(lines: DataFrame) -> DataFrame:
    """Add the partition key (order ID) and row key (order line ID), and cast to storage types."""
    return cast_decimals_to_string(
        lines.select(*entity_keys(F.col("order_id"), F.col("order_line_id")), "*")
    )


def select_category_names(tables: Tables) -> DataFrame:
    """Return the categories with their name column renamed to ``category_name``."""
    return tables["customer_categories"].withColumnRenamed(
        "customer_category_name", "category_name"
    )


def enrich_customers(tables: Tables) -> DataFrame:
    """Join customers to their category and delivery city names, dropping those that lack either match."""
    cities = tables["cities"].withColumnRenamed("city_id", "delivery_city_id")
    customers = tables["trade_customers"]
    for lookup, join_key in (
        (select_category_names(tables), "customer_category_id"),
        (cities, "delivery_city_id"),
    ):
        customers = join_lookup(
            customers, lookup, [join_key], spread_by=["customer_id"]
        )
    return customers


def category_entities(tables: Tables) -> DataFrame:
    """Build category entities, all with the same partition key."""
    keys = entity_keys(F.lit(CATEGORY_PARTITION), F.col("customer_category_id"))
    return tables["customer_categories"].select(*keys, "*")


def customer_entities(tables: Tables) -> DataFrame:
    """Build customer entities, partitioned by category."""
    keys = entity_keys(F.col("customer_category_id"), F.col("customer_id"))
    return cast_decimals_to_string(
        enrich_customers(tables).select(*keys, *CUSTOMER_PROPERTIES)
    )


def order_entities(tables: Tables) -> DataFrame:
    """Build entities from the latest version of each order, partitioned by customer."""
    return add_order_keys(latest_orders(tables["trade_orders"]))


def line_entities(tables: Tables) -> DataFrame:
    """Build entities from the latest version of each order line, partitioned by order."""
    return add_order_line_keys(latest_lines(tables["trade_order_lines"]))
