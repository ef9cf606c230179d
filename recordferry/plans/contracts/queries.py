"""Schema-agnostic jobs, each applied to a selection of tables from an input directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.operators.contract_loads import nest_with_contract
from recordferry.operators.contracts import CONTRACT_SCHEMA, Attribute
from recordferry.operators.frames import create_local_dataframe, union_all
from recordferry.operators.proposals import propose_keys, propose_parents
from recordferry.plans.sales.entities import latest_lines, latest_orders
from recordferry.sources.datasets import Dataset
from recordferry.workspace import scratch_path

TRADE_TABLES = ("trade_customers", "trade_orders", "trade_order_lines")

# Nations contain suppliers and customers, customers contain orders, and orders contain line items.
MARKET_CONTRACT = (
    Attribute("nation", 1, "n_nationkey", "", key_position=1),
    Attribute("supplier", 1, "s_suppkey", "", key_position=1),
    Attribute(
        "supplier",
        2,
        "s_nationkey",
        "",
        parent_item="nation",
        parent_attribute="n_nationkey",
    ),
    Attribute("customer", 1, "c_custkey", "", key_position=1),
    Attribute(
        "customer",
        2,
        "c_nationkey",
        "",
        parent_item="nation",
        parent_attribute="n_nationkey",
    ),
    Attribute("orders", 1, "o_orderkey", "", key_position=1),
    Attribute(
        "orders",
        2,
        "o_custkey",
        "",
        parent_item="customer",
        parent_attribute="c_custkey",
    ),
    Attribute(
        "lineitem",
        1,
        "l_orderkey",
        "",
        parent_item="orders",
        parent_attribute="o_orderkey",
    ),
    Attribute("lineitem", 2, "l_linenumber", "", sort_position=1),
    Attribute("lineitem", 3, "l_extendedprice", "", sort_position=2),
)
# Summary columns for each table in the contract: row ID, parent ID and amount.
MARKET_SUMMARY = {
    "nation": ("n_nationkey", "NULL", "NULL"),
    "supplier": ("s_suppkey", "s_nationkey", "s_acctbal"),
    "customer": ("c_custkey", "c_nationkey", "c_acctbal"),
    "orders": ("o_orderkey", "o_custkey", "o_totalprice"),
    "lineitem": ("l_linenumber", "l_orderkey", "l_extendedprice"),
}


def _read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{data_dir}/{name}.parquet") for name in names}


def _summary_columns(
    item: str, root_id: str = "NULL", page: str = "NULL"
) -> list[Column]:
    column_types = {
        "row_id": "bigint",
        "parent_id": "bigint",
        "amount": "double",
        "root_id": "bigint",
        "page": "int",
    }
    columns = [
        F.expr(expression).cast(column_types[name]).alias(name)
        for name, expression in zip(
            column_types, [*MARKET_SUMMARY[item], root_id, page]
        )
    ]
    return [F.lit(item).alias("item"), *columns]


def hierarchy_tree_load(
    spark: SparkSession, data_dir: str, page_size: int = 10
) -> DataFrame:
    """Write each nation with its descendants nested, then read back every row with its nation and page."""
    contract = Dataset.scratch(spark, "contract").replace(
        create_local_dataframe(spark, MARKET_CONTRACT, CONTRACT_SCHEMA)
    )
    load = nest_with_contract(
        _read_tables(spark, data_dir, MARKET_SUMMARY),
        contract,
        scratch_path(spark, "market"),
        page_size,
    )
    loaded_dfs = [
        load.rows(item)
        .select("row.*", "root", "page")
        .select(_summary_columns(item, "root.n_nationkey", "page"))
        for item in MARKET_SUMMARY
    ]
    return union_all(
        [
            *loaded_dfs,
            *[
                df.select(_summary_columns(item))
                for item, df in load.quarantine.items()
            ],
        ]
    )


def discover_table_keys(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (*TRADE_TABLES, "catalog_columns", "lineitem"),
) -> DataFrame:
    """Return each table's minimal candidate keys, marking the proposed primary key."""
    return propose_keys(
        _read_tables(spark, data_dir, names), Dataset.scratch(spark, "contract")
    ).keys


def discover_parent_links(
    spark: SparkSession, data_dir: str, share: float = 0.9
) -> DataFrame:
    """Infer foreign keys from the latest sales records and propose a parent for each table."""
    tables = _read_tables(
        spark, data_dir, ("customer_categories", "cities", *TRADE_TABLES)
    )
    for name, get_latest in (
        ("trade_orders", latest_orders),
        ("trade_order_lines", latest_lines),
    ):
        tables[name] = get_latest(tables[name])
    return propose_parents(tables, Dataset.scratch(spark, "contract"), share).links
