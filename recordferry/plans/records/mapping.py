"""Map records to their layouts, producing either individual values or table rows.

Each function uses a single join between whole records and tables. All other reshaping happens within
the record's row, so no shuffle is needed to regroup a record's values.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions.lists import let
from recordferry.functions.occurrences import (
    first_values,
    get_occurrence,
    is_wide,
    transpose_fields,
    max_occurrence,
    set_occurrence,
    set_pair,
    values_by_name,
)
from recordferry.operators.skew import SPLIT_COLUMN, join_lookup, get_split_columns
from recordferry.plans.records.feed import CHILD_AUDIT_COLUMNS, RECORD_ID_COLUMNS
from recordferry.plans.records.layouts import (
    DESTINATION_KEY,
    LAYOUT_KEY,
    NO_LAYOUT,
    ROUTED,
    data_columns,
    layout_tables,
)
from recordferry.sources.table_sets import QUARANTINE

VALUE_KEY = [*RECORD_ID_COLUMNS, "table_name", "column_name", "occurrence"]
# Metadata columns stored with every row. Only quarantined rows keep their ``field_pairs``.
ROW_HEADER = [
    *RECORD_ID_COLUMNS,
    "table_name",
    "occurrence",
    "change_id",
    "record_type",
    "modification_count",
    *CHILD_AUDIT_COLUMNS,
    "status",
    "field_pairs",
]


def _column_fields() -> Column:
    return values_by_name(F.col("field_pairs"), F.col("columns.field_name"))


def columns_with_values() -> Column:
    """Return a routed record's ``columns``, each with all ``values`` of its source field."""
    return F.zip_with(
        "columns",
        _column_fields(),
        lambda column, values: column.withField("values", values),
    )


def column_occurrences(
    records: DataFrame, columns: DataFrame, *attributes: str
) -> DataFrame:
    """Explode to one row per record, data column and ``occurrence``, with the ``raw_value`` and ``attributes``."""
    joined = join_lookup(
        records,
        layout_tables(columns, *attributes),
        LAYOUT_KEY,
        spread_by=["change_id"],
    )
    column_rows = joined.select("*", F.inline(columns_with_values())).drop(
        "columns", "field_pairs"
    )
    value_rows = column_rows.select(
        "*", F.posexplode("values").alias("index", "raw_value")
    )
    return value_rows.withColumn("occurrence", F.col("index") + 1).drop(
        "index", "values"
    )


def mapped_values(
    records: DataFrame, columns: DataFrame, *attributes: str
) -> DataFrame:
    """Return non-null mapped values: the first occurrence for base columns and all occurrences for child columns."""
    is_mapped = F.col("is_child") | (F.col("occurrence") == 1)
    return column_occurrences(records, columns, *attributes).filter(
        is_mapped & F.col("raw_value").isNotNull()
    )


def route_records(
    records: DataFrame, destinations: DataFrame, on: Sequence[str] = DESTINATION_KEY
) -> DataFrame:
    """Return one row per record and destination. Unmatched records are quarantined rather than dropped."""
    routed = join_lookup(records, destinations, on, "left", spread_by=["change_id"])
    return routed.fillna(
        {"status": NO_LAYOUT, "table_name": QUARANTINE, "is_child": False}
    )


def table_rows(routed: DataFrame) -> DataFrame:
    """Build rows of ``column_values``: one per record for a base table, one per occurrence for a child table."""
    pairs = F.col("field_pairs")
    names = F.col("columns.field_name")
    is_child = F.col("is_child")
    transposed = let(
        _column_fields(),
        lambda fields: transpose_fields(
            fields, F.when(is_child, max_occurrence(fields)).otherwise(1)
        ),
    )
    row_arrays = F.when(is_child | is_wide(pairs, names), transposed).otherwise(
        F.array(first_values(pairs, names))
    )
    quarantined_pairs = F.when(F.col("table_name") == QUARANTINE, pairs)
    base_mod_count = F.when(~is_child, F.col("modification_count"))
    return (
        routed.withColumn("lists", row_arrays)
        .withColumns(
            {"field_pairs": quarantined_pairs, "modification_count": base_mod_count}
        )
        # A non-outer explode of a plain column would add a size filter, which evaluates the arrays twice.
        .select("*", F.posexplode_outer("lists").alias("index", "column_values"))
        .filter(F.col("index").isNotNull())
        .withColumn("occurrence", F.col("index") + 1)
        .drop("index", "lists")
    )


def to_cell_map(values_column: str) -> Column:
    """Convert a row's value array to ``cells``, a map from column name to value that omits nulls."""
    cell_map = F.map_from_arrays("columns.column_name", values_column)
    return F.map_filter(cell_map, lambda _, value: value.isNotNull()).alias("cells")


def get_header_columns(routed: DataFrame) -> list[str]:
    """Return ``ROW_HEADER`` plus, when present, the split column and the ``slots`` used to write a ``TableSet``."""
    return [
        *ROW_HEADER,
        *get_split_columns(routed),
        *(["slots"] if "slots" in routed.columns else []),
    ]


def raw_rows(routed: DataFrame, *extra_columns: str) -> DataFrame:
    """Build table rows whose ``cells`` contain raw strings."""
    return table_rows(routed).select(
        *get_header_columns(routed), *extra_columns, to_cell_map("column_values")
    )


def child_rows(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build child table rows by aligning each record's repeating fields by occurrence."""
    child_tables = layout_tables(layouts.filter("is_child"))
    joined = join_lookup(records, child_tables, LAYOUT_KEY, spread_by=["change_id"])
    return table_rows(joined).select(
        *RECORD_ID_COLUMNS,
        "table_name",
        "occurrence",
        "column_values",
        *CHILD_AUDIT_COLUMNS,
    )


def edit_occurrences(
    records: DataFrame, layouts: DataFrame, read_at: int, write_at: int, value: str
) -> DataFrame:
    """For each repeating field in a record's layout, read occurrence ``read_at`` and set ``write_at`` to ``value``."""
    child_columns = data_columns(layouts).filter("is_child AND field_name IS NOT NULL")
    repeating_fields = child_columns.groupBy(LAYOUT_KEY).agg(
        F.collect_set(F.struct("field_name")).alias("columns")
    )
    joined = join_lookup(records, repeating_fields, LAYOUT_KEY, spread_by=["change_id"])
    values = F.col("values")
    return joined.select(*RECORD_ID_COLUMNS, F.inline(columns_with_values())).select(
        *RECORD_ID_COLUMNS,
        "field_name",
        get_occurrence(values, read_at).alias("read_value"),
        set_occurrence(values, write_at, F.lit(value)).alias("values_after"),
    )


class FieldEdit(NamedTuple):
    """An update to a field's value. Setting ``occurrence`` limits the edit to layouts in which the field repeats."""

    field: str
    value: str | None
    occurrence: int | None = None


def set_fields(
    records: DataFrame, layouts: DataFrame, edits: Sequence[FieldEdit]
) -> DataFrame:
    """Apply edits in order to records whose layout contains the edited field, and add an ``is_changed`` flag.

    The result is a feed of full records that can be split into tables directly.
    """

    def is_applicable(edit: FieldEdit) -> Column:
        return F.bool_or(
            (F.col("field_name") == edit.field)
            & (F.col("is_child") | F.lit(edit.occurrence is None))
        )

    def apply_edit(pairs: Column, index: int) -> Column:
        field, value, occurrence = edits[index]
        position = 1 if occurrence is None else occurrence
        should_apply = F.col("applies")[index]
        return let(
            pairs,
            lambda pairs: F.when(
                should_apply, set_pair(pairs, field, position, value)
            ).otherwise(pairs),
        )

    target_columns = data_columns(layouts).filter(
        F.col("field_name").isin([edit.field for edit in edits])
    )
    edit_flags = target_columns.groupBy(LAYOUT_KEY).agg(
        F.array(*map(is_applicable, edits)).alias("applies")
    )
    before = after = F.coalesce("field_pairs", F.array())
    for index in range(len(edits)):
        after = apply_edit(after, index)
    updated = join_lookup(
        records, edit_flags, LAYOUT_KEY, "left", spread_by=["change_id"]
    ).withColumn("after", after)
    output_columns = {
        "field_pairs": F.col("after"),
        "is_changed": F.col("after") != before,
    }
    return updated.withColumns(output_columns).select(
        *records.drop("tag", SPLIT_COLUMN).columns, "is_changed"
    )


def exclude_quarantined(df: DataFrame) -> DataFrame:
    """Filter out quarantined rows, keeping those routed to a table."""
    return df.filter(F.col("status") == ROUTED)
