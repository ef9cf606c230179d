"""Discover inclusion dependencies (foreign key candidates) using an inverted index from values to columns.

All tables are scanned once and all column pairs are evaluated together (De Marchi, Lopes and Petit, "Efficient
Algorithms for Mining Inclusion Dependencies", 2002). Values are counted per column before they are shuffled, so
the size of an index entry is bounded by the number of columns, however often its value occurs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from recordferry.functions.columns import named
from recordferry.operators.frames import create_local_dataframe, union_all
from recordferry.workspace import save

VALUE_COLUMNS = ["number", "text"]
CELL_SCHEMA = "column_id int, number bigint, text string"


def _cell_struct(column_id: int, field: StructField) -> Column:
    value, null_value = named(field.name), F.lit(None)
    number, text = (
        (null_value, value)
        if isinstance(field.dataType, StringType)
        else (value, null_value)
    )
    return F.struct(
        F.lit(column_id).alias("column_id"),
        number.cast("bigint").alias("number"),
        text.cast("string").alias("text"),
    )


def _value_counts(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, StructField]]
) -> DataFrame:
    """Count the ``rows`` for each distinct value of each column, including null."""
    cell_dfs = [
        create_local_dataframe(
            next(iter(tables.values())).sparkSession, [], CELL_SCHEMA
        )
    ]
    for name, df in tables.items():
        if cell_structs := [
            _cell_struct(column_id, field)
            for column_id, (table, field) in enumerate(columns)
            if table == name
        ]:
            cell_dfs.append(df.select(F.inline(F.array(*cell_structs))))
    return (
        union_all(cell_dfs)
        .groupBy("column_id", *VALUE_COLUMNS)
        .agg(F.count("*").alias("rows"))
    )


def find_inclusion_dependencies(
    tables: Mapping[str, DataFrame], min_coverage: float = 0.9
) -> DataFrame:
    """Find column pairs where at least ``min_coverage`` of the child's non-null rows match a value in the parent.

    A parent column must be unique and non-null. Integers of any width are compared with each other, as are strings;
    other types are ignored. ``child_rows`` counts the child's non-null rows, ``orphan_rows`` those with no match in the
    parent, and ``matched_values`` the distinct values matched. Column names are ignored, so a pair may be coincidental.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("The share must be above 0 and at most 1")
    comparable_types = IntegralType | StringType
    columns = [
        (name, field)
        for name, df in tables.items()
        for field in df.schema
        if isinstance(field.dataType, comparable_types)
    ]
    counts_df = save(_value_counts(tables, columns))
    is_not_null = F.expr("number IS NOT NULL OR text IS NOT NULL")
    non_null_count = F.sum(F.when(is_not_null, F.col("rows")))
    is_unique = F.bool_and(is_not_null & (F.col("rows") == 1))
    profile = (
        counts_df.groupBy("column_id")
        .agg(non_null_count.alias("filled"), is_unique.alias("is_parent"))
        .collect()
    )

    def build_column_metadata(side: str) -> DataFrame:
        rows = [
            (
                column_id,
                columns[column_id][0],
                columns[column_id][1].name,
                non_null_count,
            )
            for column_id, non_null_count, _ in profile
        ]
        schema = (
            f"{side} int, {side}_table string, {side}_column string, {side}_rows bigint"
        )
        return create_local_dataframe(counts_df.sparkSession, rows, schema)

    postings = F.collect_list(
        F.struct(F.col("column_id").alias("child"), "rows")
    ).alias("holders")
    index_df = (
        counts_df.filter(is_not_null)
        .groupBy(VALUE_COLUMNS)
        .agg(postings)
        .filter(F.size("holders") > 1)
    )
    parent_ids = [column.column_id for column in profile if column.is_parent]
    parents = F.sort_array(
        F.filter("holders.child", lambda column_id: column_id.isin(parent_ids))
    ).alias("parents")
    # Many values share the same set of parents, so aggregate them before exploding to one row per parent.
    by_parents = index_df.select(parents, F.inline("holders")).groupBy(
        "parents", "child"
    )
    totals_df = by_parents.agg(
        F.sum("rows").alias("rows"), F.count("*").alias("values")
    )
    by_pair = (
        totals_df.withColumn("parent", F.explode("parents"))
        .filter("parent != child")
        .groupBy("child", "parent")
    )
    matched_df = by_pair.agg(
        F.sum("rows").alias("rows"), F.sum("values").alias("matched_values")
    )

    threshold = Fraction(min_coverage).limit_denominator(10**6)
    candidates_df = matched_df.join(build_column_metadata("child"), "child").join(
        build_column_metadata("parent"), "parent"
    )
    return candidates_df.filter(
        F.col("rows") * threshold.denominator
        >= F.col("child_rows") * threshold.numerator
    ).select(
        "child_table",
        "child_column",
        "parent_table",
        "parent_column",
        "child_rows",
        (F.col("child_rows") - F.col("rows")).alias("orphan_rows"),
        "matched_values",
        "parent_rows",
    )
