"""Example of a contract-driven load of custom tables, using an order book."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.operators.contract_loads import LOADED, OUTCOME, load_with_contract
from recordferry.operators.frames import union_all
from recordferry.plans.sales.contract import order_book_contract
from recordferry.sources.datasets import Dataset
from recordferry.workspace import scratch_path

ROW_ID_COLUMNS = {
    "customer": "c_custkey",
    "orders": "o_orderkey",
    "lineitem": "l_orderkey",
}


def _build_outcome_rows(
    item: str, df: DataFrame, outcome: Column, quantity: Column
) -> DataFrame:
    return df.select(
        F.lit(item).alias("item"),
        F.col(ROW_ID_COLUMNS[item]).cast("bigint").alias("row_id"),
        (F.col("l_linenumber") if item == "lineitem" else F.lit(None))
        .cast("int")
        .alias("line_number"),
        outcome.alias("outcome"),
        quantity.cast("bigint").alias("total_quantity"),
    )


def contract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers, orders and line items, and return each row's outcome and total loaded line item quantity."""
    tables = {
        item: spark.read.parquet(f"{data_dir}/{item}.parquet")
        for item in ROW_ID_COLUMNS
    }
    contract = Dataset.scratch(spark, "contract").replace(order_book_contract(spark))
    result = load_with_contract(
        tables,
        contract,
        scratch_path(spark, "order-book"),
        datetime.now(),
        "order-book",
    )

    lines = result.rows("lineitem").select(
        "root.c_custkey", F.col("row.l_orderkey").alias("o_orderkey"), "row.*"
    )
    stored = {"lineitem": lines.withColumnRenamed("l_quantity", "quantity")}
    for item in ("customer", "orders"):
        totals = lines.groupBy(ROW_ID_COLUMNS[item]).agg(
            F.sum("l_quantity").alias("quantity")
        )
        stored[item] = (
            result.rows(item)
            .select(f"row.{ROW_ID_COLUMNS[item]}")
            .join(totals, ROW_ID_COLUMNS[item], "left")
            .fillna(0)
        )
    loaded = [
        _build_outcome_rows(item, df, F.lit(LOADED), F.col("quantity"))
        for item, df in stored.items()
    ]
    quarantined = [
        _build_outcome_rows(item, df, F.col(OUTCOME), F.lit(None))
        for item, df in result.quarantine.items()
    ]
    return union_all([*loaded, *quarantined])
