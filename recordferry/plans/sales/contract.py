"""Data contracts for the sales schema: constraints, defaults and hierarchy."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from recordferry.operators.contracts import CONTRACT_SCHEMA, Attribute
from recordferry.operators.frames import create_local_dataframe
from recordferry.operators.nesting import Hierarchy, Level
from recordferry.sources import schemas

# Composite key of each item: (parent ID, own ID).
COMPOSITE_KEYS = {
    "trade_customers": ("customer_category_id", "customer_id"),
    "trade_orders": ("customer_id", "order_id"),
    "trade_order_lines": ("order_id", "order_line_id"),
}

# The sequence that generates each item's surrogate key.
SEQUENCES = {
    "trade_customers": "CustomerID",
    "trade_orders": "TransactionID",
    "trade_order_lines": "TransactionID",
}

# Nullable columns. All others are required.
OPTIONAL_COLUMNS = (
    "buying_group_id",
    "alternate_contact_person_id",
    "credit_limit",
    "delivery_run",
    "run_position",
    "delivery_address_line2",
    "delivery_location",
    "postal_address_line2",
    "picked_by_person_id",
    "backorder_order_id",
    "customer_purchase_order_number",
    "comments",
    "delivery_instructions",
    "internal_comments",
    "picking_completed_when",
    "unit_price",
)

# Maximum length of each string column, in characters.
TEXT_LIMITS = {
    "customer_name": 100,
    "phone_number": 20,
    "fax_number": 20,
    "delivery_run": 5,
    "run_position": 5,
    "website_url": 256,
    "delivery_address_line1": 60,
    "delivery_address_line2": 60,
    "delivery_postal_code": 10,
    "postal_address_line1": 60,
    "postal_address_line2": 60,
    "postal_postal_code": 10,
    "customer_purchase_order_number": 20,
    "comments": 8000,
    "delivery_instructions": 8000,
    "internal_comments": 8000,
    "description": 100,
}

# Maps each Spark type in the extracts to its contract type and length in bytes.
CONTRACT_TYPES = {
    "long": ("Integer", 8),
    "integer": ("Integer", 4),
    "decimal": ("NUMERIC", None),
    "string": ("String", None),
    "boolean": ("Boolean", None),
    "date": ("Date", None),
    "timestamp_ntz": ("Datetime", None),
    "binary": ("Binary", None),
}

# Warehouse schema for order lines, including defaults and generated columns.
WAREHOUSE_LINES = "warehouse_order_lines"
WAREHOUSE_LINE_ATTRIBUTES = (
    Attribute(
        WAREHOUSE_LINES, 1, "order_line_id", "Integer", 8, required=True, key_position=1
    ),
    Attribute(
        WAREHOUSE_LINES,
        2,
        "line_key",
        "Integer",
        8,
        required=True,
        identity_seed=1,
        identity_step=1,
    ),
    Attribute(WAREHOUSE_LINES, 3, "quantity", "Integer", 4, default_value="1"),
    Attribute(WAREHOUSE_LINES, 4, "picked_quantity", "Integer", 4, default_value="0"),
    Attribute(
        WAREHOUSE_LINES,
        5,
        "unit_price",
        "NUMERIC",
        precision=18,
        scale=2,
        default_value="0.00",
    ),
    Attribute(WAREHOUSE_LINES, 6, "tax_rate", "NUMERIC", precision=18, scale=3),
    Attribute(WAREHOUSE_LINES, 7, "is_active", "Boolean", default_value="1"),
    Attribute(
        WAREHOUSE_LINES, 8, "modified_date", "Datetime", default_value="GETDATE()"
    ),
    Attribute(WAREHOUSE_LINES, 9, "rowguid", "Guid", default_value="NEWID()"),
)

# Documents are rooted at the customer, because nesting by category would put much of the data in a single row.
HIERARCHY = Hierarchy(
    levels=(
        Level("categories", "customer_category_id", ("category_name",)),
        Level("customers", "customer_id", ("customer_name",)),
        Level("orders", "order_id", ("order_date",)),
        Level("lines", "order_line_id", ("stock_item_id", "quantity", "unit_price")),
    ),
    start="customers",
)


def _extract_attributes(item: str) -> Iterator[Attribute]:
    key_columns = COMPOSITE_KEYS[item]
    for ordinal, field in enumerate(
        StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[item]), 1
    ):
        is_decimal = isinstance(field.dataType, DecimalType)
        yield Attribute(
            item,
            ordinal,
            field.name,
            *CONTRACT_TYPES[field.dataType.typeName()],
            precision=(
                field.dataType.precision if is_decimal else TEXT_LIMITS.get(field.name)
            ),
            scale=field.dataType.scale if is_decimal else None,
            required=field.name not in OPTIONAL_COLUMNS,
            key_position=(
                key_columns.index(field.name) + 1 if field.name in key_columns else None
            ),
        )


def sales_contract(spark: SparkSession) -> DataFrame:
    """Build the contract table for the three extracts and the warehouse order lines."""
    source_attributes = [
        attribute for item in COMPOSITE_KEYS for attribute in _extract_attributes(item)
    ]
    return create_local_dataframe(
        spark, [*source_attributes, *WAREHOUSE_LINE_ATTRIBUTES], CONTRACT_SCHEMA
    )


def order_book_contract(spark: SparkSession) -> DataFrame:
    """Build the contract for a simple order book, where customers have orders and orders have line items."""

    def required_int(
        item: str, ordinal: int, name: str, length: int = 8, **kwargs: object
    ) -> Attribute:
        return Attribute(
            item, ordinal, name, "Integer", length, required=True, **kwargs
        )

    attributes = [
        required_int("customer", 1, "c_custkey", key_position=1),
        Attribute("customer", 2, "c_name", "String", required=True),
        Attribute("customer", 3, "c_mktsegment", "String", precision=9),
        required_int("orders", 1, "o_orderkey", key_position=1),
        required_int(
            "orders",
            2,
            "o_custkey",
            parent_item="customer",
            parent_attribute="c_custkey",
        ),
        Attribute("orders", 3, "o_orderdate", "Datetime", required=True),
        required_int(
            "lineitem",
            1,
            "l_orderkey",
            key_position=1,
            parent_item="orders",
            parent_attribute="o_orderkey",
        ),
        required_int("lineitem", 2, "l_linenumber", 4, key_position=2),
        Attribute("lineitem", 3, "l_quantity", "Integer", 1, default_value="1"),
    ]
    return create_local_dataframe(spark, attributes, CONTRACT_SCHEMA)


def sequence_contract(spark: SparkSession) -> DataFrame:
    """Build the contract that adds a ``sequence_value`` to each extract. Orders and order lines share a sequence."""
    attributes = []
    for item, sequence in SEQUENCES.items():
        attributes += [
            Attribute(
                item,
                1,
                COMPOSITE_KEYS[item][-1],
                "Integer",
                8,
                required=True,
                key_position=1,
            ),
            Attribute(
                item,
                2,
                "sequence_value",
                "Integer",
                8,
                default_value=f"(NEXT VALUE FOR [Sequences].[{sequence}])",
            ),
        ]
    return create_local_dataframe(spark, attributes, CONTRACT_SCHEMA)
