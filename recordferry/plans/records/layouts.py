"""Record layouts: the schema that the dictionary defines for each file and tag.

Layouts are kept as DataFrames and joined to the records, so one plan handles all files and nothing that
scales with the dictionary is collected to the driver. Arrays only ever hold the columns of a single table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions.names import CHILD_SUFFIX, history_twin
from recordferry.operators.dedupe import first_per_key, window_over
from recordferry.plans.dictionary.vocabulary import (
    LEGACY_SOURCE,
    RECORD_KEY,
    snapshot,
    record_type_tag,
    without_system_columns,
)
from recordferry.sources.table_sets import QUARANTINE

LAYOUT_KEY = ["file_source", "tag"]
LAYOUT_COLUMN_KEY = [*LAYOUT_KEY, "table_name", "column_name"]
DESTINATION_KEY = [*LAYOUT_KEY, "is_history"]
TYPE_COLUMNS = ["sql_type", "column_length", "decimal_places"]

ROUTED = "routed"
NO_LAYOUT = "no_layout"
NO_HISTORY = "no_history"


def column_type() -> Column:
    """Return a layout column's type as the struct expected by the typed value functions."""
    return F.struct(*TYPE_COLUMNS)


def layout_columns(dictionary: DataFrame, version: int) -> DataFrame:
    """Return all layout columns in a version, deduplicated by keeping the first dictionary row in sort order."""
    df = without_system_columns(
        snapshot(dictionary, version, LEGACY_SOURCE), "record_model"
    )
    tagged = df.withColumn("tag", record_type_tag(F.col("record_type")))
    return first_per_key(
        tagged,
        LAYOUT_COLUMN_KEY,
        [name for name in df.columns if name not in LAYOUT_COLUMN_KEY],
    ).select(
        *LAYOUT_COLUMN_KEY,
        F.col("table_name").endswith(CHILD_SUFFIX).alias("is_child"),
        F.col("column_name").endswith(RECORD_KEY).alias("is_key"),
        F.col("has_history_group").eqNullSafe("Y").alias("has_history"),
        F.col("legacy_column_name").alias("field_name"),
        F.lower("sql_type").alias("sql_type"),
        "column_length",
        "decimal_places",
        F.col("is_base64").eqNullSafe(1).alias("is_base64"),
        "translation_rule",
    )


def data_columns(layouts: DataFrame) -> DataFrame:
    """Return the non-key layout columns, which are populated from field values."""
    return layouts.filter(~F.col("is_key"))


def layout_tables(layouts: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per table, with its data ``columns`` sorted by name, each with its field and ``attributes``."""
    column = F.when(
        ~F.col("is_key"), F.struct("column_name", "field_name", *attributes)
    )
    return layouts.groupBy(*LAYOUT_KEY, "table_name", "is_child").agg(
        F.sort_array(F.collect_list(column)).alias("columns"),
        F.bool_or("has_history").alias("has_history"),
    )


def with_history_destinations(tables: DataFrame) -> DataFrame:
    """Expand each table into two destinations: itself for current records and its history table for history records."""
    name = F.col("table_name")
    expanded = tables.withColumn(
        "is_history", F.explode(F.lit([False, True]))
    ).withColumn("layout_table", name)
    destination_name = F.when(F.col("is_history"), history_twin(name)).otherwise(name)
    return expanded.withColumns(
        {"table_name": destination_name, "status": F.lit(ROUTED)}
    )


def destinations(tables: DataFrame) -> DataFrame:
    """Return the destination tables for each file, tag and ``is_history`` value.

    Layouts without a base table are excluded. A layout that does not track history gets a single
    quarantine destination for history records instead of history tables.
    """
    layout_window = window_over(LAYOUT_KEY)
    layout_aggs = {
        "first_base": F.min(F.when(~F.col("is_child"), F.col("table_name"))).over(
            layout_window
        ),
        "has_history": F.bool_or("has_history").over(layout_window),
    }
    candidates = with_history_destinations(
        tables.withColumns(layout_aggs).filter(F.col("first_base").isNotNull())
    )
    is_routable = ~F.col("is_history") | F.col("has_history")
    routing_columns = {
        "status": F.when(is_routable, ROUTED).otherwise(NO_HISTORY),
        "table_name": F.when(is_routable, F.col("table_name")).otherwise(QUARANTINE),
        "columns": F.when(is_routable, F.col("columns")),
    }
    routes = candidates.filter(
        is_routable | (F.col("layout_table") == F.col("first_base"))
    )
    return routes.withColumns(routing_columns).drop("first_base")
