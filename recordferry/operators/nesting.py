"""Nest a linear hierarchy of tables into documents with unpaginated inner arrays, and flatten them again.

Use ``trees`` when a parent has several child tables, or when an inner array may be too large for one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from recordferry.functions.columns import unique_column_name
from recordferry.operators.ordering import number_rows
from recordferry.operators.skew import join_lookup, salted_join
from recordferry.workspace import save


@dataclass(frozen=True)
class Level:
    """One level of a hierarchy. Its table has one row per ``key`` and includes its parent's key as a foreign key."""

    item: str
    key: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Hierarchy:
    """Levels in top-down order, with ``start`` naming the document root.

    Levels below ``start`` become arrays named after their item; those above it become top-level columns.
    The array directly below ``start`` is paginated, so that a heavily skewed parent produces
    many documents of bounded size instead of one oversized document.
    """

    levels: tuple[Level, ...]
    start: str
    page_size: int = 100

    @property
    def page_column(self) -> str:
        """The name of the page number column: ``page``, unless a level already uses that name."""
        return unique_column_name(
            "page",
            [
                name
                for level in self.levels
                for name in (level.item, level.key, *level.columns)
            ],
        )

    def split(self) -> tuple[tuple[Level, ...], Level, tuple[Level, ...]]:
        """Split the levels into ancestors, the document root and descendants."""
        root_index = [level.item for level in self.levels].index(self.start)
        if root_index == len(self.levels) - 1:
            raise ValueError(f"Nothing is nested under {self.start}")
        return (
            self.levels[:root_index],
            self.levels[root_index],
            self.levels[root_index + 1 :],
        )

    def document_schema(self, schemas: Mapping[str, StructType]) -> StructType:
        """Build the document schema from the schema of each item."""
        ancestors, root, descendants = self.split()
        nested_fields = []
        for level in reversed(descendants):
            level_fields = [
                schemas[level.item][name] for name in (level.key, *level.columns)
            ]
            nested_fields = (
                StructType()
                .add(level.item, ArrayType(StructType([*level_fields, *nested_fields])))
                .fields
            )
        key_fields = (
            StructType([schemas[root.item][root.key]])
            .add(self.page_column, "integer")
            .fields
        )
        flat_fields = [
            schemas[level.item][name]
            for level in (root, *reversed(ancestors))
            for name in level.columns
        ]
        return StructType([*key_fields, *flat_fields, *nested_fields])


def _lists(
    rows: DataFrame,
    keys: DataFrame,
    group: list[str],
    levels: Sequence[Level],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Collect the first level's rows into one sorted array per group, recursively nesting the deeper levels.

    ``keys`` is the cheapest DataFrame to compute that contains the keys of ``rows``.
    """
    level, *descendants = levels
    fields = [level.key, *level.columns]
    if descendants:
        child_item = descendants[0].item
        # Drop orphans first, so a hot key with no parent does not build a huge array that is then discarded.
        matched_df = salted_join(
            tables[child_item],
            keys.select(level.key),
            [level.key],
            "left_semi",
            [descendants[0].key],
        )
        rows = rows.join(
            _lists(matched_df, matched_df, [level.key], descendants, tables),
            level.key,
            "left",
        )
        fields.append(F.coalesce(child_item, F.array()).alias(child_item))
    return rows.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(level.item)
    )


def nest(tables: Mapping[str, DataFrame], hierarchy: Hierarchy) -> DataFrame:
    """Build one document per root row and page. Arrays are sorted by key, and orphan rows are dropped.

    Parents are the lookup side of the join, which keeps a large parent's pages distributed across partitions.
    """
    ancestors, root, descendants = hierarchy.split()
    roots_df = tables[root.item]
    for level in reversed(ancestors):
        roots_df = join_lookup(
            roots_df, tables[level.item], [level.key], "left", spread_by=[root.key]
        )
    flat_columns = [
        name for level in (root, *reversed(ancestors)) for name in level.columns
    ]
    roots_df = roots_df.select(root.key, *flat_columns)

    child_level = descendants[0]
    page_column = hierarchy.page_column
    children_df = tables[child_level.item].select(
        root.key, child_level.key, *child_level.columns
    )
    children_df = save(
        salted_join(
            children_df,
            tables[root.item].select(root.key),
            [root.key],
            "left_semi",
            [child_level.key],
        )
    )
    page_number = F.floor((F.col("_position") - 1) / hierarchy.page_size).cast("int")
    numbered_df = number_rows(
        children_df, [child_level.key], [root.key], "_position"
    ).withColumn(page_column, page_number)
    arrays_df = _lists(
        numbered_df, children_df, [root.key, page_column], descendants, tables
    )
    pages_df = join_lookup(arrays_df, roots_df, [root.key], spread_by=[page_column])
    childless_df = roots_df.join(
        children_df.select(root.key).distinct(), root.key, "left_anti"
    )
    documents = pages_df.unionByName(
        childless_df.withColumns({page_column: F.lit(0), child_level.item: F.array()})
    )
    return documents.select(root.key, page_column, *flat_columns, child_level.item)


def flatten(documents: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Explode documents into one row per leaf element. A childless parent yields one row with null child columns."""
    df = documents.drop(hierarchy.page_column)
    for level in hierarchy.split()[2]:
        df = df.select("*", F.inline_outer(level.item)).drop(level.item)
    return df
