"""Nest a tree of tables into size-bounded documents, and unnest those documents back into rows.

Each child table is stored as a separate array in its parent, so sibling tables never produce a cross product. Arrays
are limited to one page. A root's first document holds page 0 of every array, at every depth. Each later page is a
*continuation*: a document with the same schema that holds only the path to that page, with just the identifying
columns of its ancestor rows. A skewed parent with a third of all children is thus split across many documents and tasks.

A document starts with two metadata columns: the item whose array it ``continues`` (null in a first document) and that
array's ``page``. The root's columns follow, then its child arrays. Generated column names are prefixed with underscores
if they collide with a table's own columns. A root without child tables is stored as flat rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions.columns import (
    to_comparable,
    named,
    row_hash,
    unique_column_name,
)
from recordferry.operators.dedupe import first_per_key, window_over
from recordferry.operators.ordering import groups_fit_tasks, number_rows
from recordferry.operators.skew import salted_join, choose_partition_count
from recordferry.workspace import save

PAGE_SIZE = 100
# Each task sorts its rows several times, so keep partitions small enough to sort in memory.
SIBLINGS_PER_TASK, PARTS_PER_TASK = 2**19, 2**18

# Takes the input rows as a ``given`` struct plus their join keys, and adds a ``fault`` column, null for valid rows.
# A window whose partition columns include the join keys needs no extra shuffle.
Validator = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Tree:
    """An item and its child items. ``link`` pairs its foreign key columns with the parent columns they reference.

    Siblings are sorted by ``order``, ascending with nulls first. Ties are broken by row hash.
    """

    item: str
    key: tuple[str, ...] = ()
    link: tuple[tuple[str, str], ...] = ()
    order: tuple[str, ...] = ()
    children: tuple[Tree, ...] = ()

    def identity(self) -> list[str]:
        """Return the key columns plus any other columns that child items reference."""
        return list(
            dict.fromkeys(
                [
                    *self.key,
                    *[name for child in self.children for _, name in child.link],
                ]
            )
        )

    def paths(self) -> Iterator[tuple[Tree, ...]]:
        """Yield the path from this node to every item, in pre-order."""
        yield (self,)
        for child in self.children:
            yield from ((self, *path) for path in child.paths())


class NestingResult(NamedTuple):
    """The nested ``documents`` and, for each non-root item, the unmodified input rows that have no nested parent."""

    documents: DataFrame
    orphans: dict[str, DataFrame]


def _fields(row: Column, names: Sequence[str]) -> list[Column]:
    return [row[name].alias(name) for name in names]


def _with_row_and_rank(
    rows: DataFrame, tree: Tree, output_cols: Sequence[Column]
) -> DataFrame:
    """Derive the output ``row`` and its sibling sort key, ``rank``, from ``given`` without column name collisions."""
    input_df = rows.select("given.*")
    temp_name = unique_column_name("held", input_df.columns)
    flattened_df = rows.select("given.*", F.struct("*").alias(temp_name))
    wrapped_df = flattened_df.select(
        f"{temp_name}.*",
        F.struct(*output_cols).alias("row"),
        row_hash(input_df).alias("tie"),
    )
    row_schema = wrapped_df.schema["row"].dataType
    sort_cols = [
        to_comparable(F.col("row")[name], row_schema[name].dataType).alias(f"by_{i}")
        for i, name in enumerate(tree.order)
    ]
    return wrapped_df.withColumn("rank", F.struct(*sort_cols, "tie")).drop("tie")


def _mark_valid(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "string(NULL) AS fault")


def _attach_to_parents(
    rows: DataFrame,
    parents: DataFrame,
    path: Sequence[Tree],
    output_cols: Sequence[Column],
    validator: Validator,
) -> DataFrame:
    """Left join child rows to their parents, adding ``row``, ``rank`` and each row's ``position`` among its siblings.

    Matched rows also get their ``parent`` serial, its ``document``, and their ancestors' identities in ``above``.
    Parents are deduplicated on the join keys, keeping the first, so the join never duplicates a child.
    Rows with a ``fault`` sort last, so removing them leaves no gaps in the positions.
    """
    *_, parent, tree = path
    row = F.col("row")
    join_keys = [f"link_{i}" for i in range(len(tree.link))]
    wrapped_df = _with_row_and_rank(rows, tree, output_cols)
    child_keys, parent_keys = (
        [row[pair[side]].alias(name) for name, pair in zip(join_keys, tree.link)]
        for side in (0, 1)
    )
    key_schema = wrapped_df.select(child_keys).union(parents.select(parent_keys)).schema

    def with_join_keys(df: DataFrame, key_cols: Sequence[Column]) -> DataFrame:
        return df.withColumns(
            {
                field.name: col.try_cast(field.dataType)
                for field, col in zip(key_schema, key_cols)
            }
        )

    parent_identity = F.struct(*_fields(row, parent.identity())).alias(
        f"level_{len(path) - 2}"
    )
    ancestors = F.struct(
        *(["above.*"] if "above" in parents.columns else []), parent_identity
    ).alias("above")
    dedupe_order = ["rank", "page", "place", "serial"]
    parent_df = with_join_keys(parents, parent_keys).select(
        *join_keys, *dedupe_order, "document", ancestors
    )
    child_df = with_join_keys(wrapped_df, child_keys).select("given", *join_keys)
    num_partitions = (
        choose_partition_count(child_df, SIBLINGS_PER_TASK)
        if groups_fit_tasks(child_df, join_keys)
        else None
    )
    if num_partitions and groups_fit_tasks(parent_df, join_keys):
        num_partitions = max(
            num_partitions, choose_partition_count(parent_df, SIBLINGS_PER_TASK)
        )
        parent_df = parent_df.repartition(num_partitions, *join_keys)
    unique_parent_df = first_per_key(
        parent_df, join_keys, ["above", *dedupe_order]
    ).selectExpr(*join_keys, "above", "document", "serial AS parent")
    if num_partitions:
        # Shuffle the input rows once and reuse that partitioning for validation, row numbering and the join.
        validated_df = validator(child_df.repartition(num_partitions, *join_keys))
        position = F.row_number().over(window_over(join_keys).orderBy("fault", "rank"))
        numbered_df = _with_row_and_rank(validated_df, tree, output_cols).select(
            *validated_df.columns, position.alias("position")
        )
        return _with_row_and_rank(
            numbered_df.join(unique_parent_df, join_keys, "left"), tree, output_cols
        )
    ranked_df = (
        _with_row_and_rank(validator(child_df), tree, output_cols)
        .drop("row")
        .withColumn("origin", F.spark_partition_id())
    )
    numbered_df = number_rows(ranked_df, ["fault", "rank", "origin"], join_keys).drop(
        "rank", "origin"
    )
    return _with_row_and_rank(
        salted_join(
            numbered_df, unique_parent_df, join_keys, "left", ["position"], child_df
        ),
        tree,
        output_cols,
    )


def _collect_member_nodes(is_member: Column, node: str) -> Column:
    """Collect the nodes of a group's member rows into an array sorted by ``place``, their offset in the page."""
    entries = F.collect_list(
        F.when(is_member, F.struct("place", F.col(node).alias("node")))
    )
    return F.array_sort(entries, lambda left, right: left["place"] - right["place"])[
        "node"
    ]


class _DocumentBuilder:
    """Assigns each item's rows to documents top-down, then shuffles once to build each document in a single task.

    The ``document`` hash is only a partition key. Rows are matched to their parents by serial.
    """

    def __init__(self, paths: Sequence[Sequence[Tree]], page_size: int):
        self.paths = paths
        self.page_size = page_size
        self.placed = {}
        self.orphans = {}
        self.list_types = {}
        self.numbers = {path[-1].item: item_id for item_id, path in enumerate(paths)}

    def place(
        self,
        table: DataFrame,
        path: Sequence[Tree],
        output_cols: Sequence[Column],
        validator: Validator | None,
    ) -> None:
        tree = path[-1]
        input_df = table.select(F.struct("*").alias("given"))
        row_id = F.monotonically_increasing_id()
        document_hash = F.hash(F.lit(self.numbers[tree.item]), "parent", "page")
        if len(path) == 1:
            root_df = save(
                _with_row_and_rank(input_df, tree, output_cols)
                .drop("given")
                .withColumn("serial", row_id)
            )
            paged_root_df = root_df.selectExpr(
                "*", "serial AS parent", "0 AS page", "0 AS place"
            )
            self.placed[tree.item] = paged_root_df.withColumn("document", document_hash)
            return
        paged_df = _attach_to_parents(
            input_df,
            self.placed[path[-2].item],
            path,
            output_cols,
            validator or _mark_valid,
        ).selectExpr(
            "*",
            f"int((position - 1) DIV {self.page_size}) AS page",
            f"int((position - 1) % {self.page_size}) AS place",
        )
        is_assigned = F.col("parent").isNotNull() & F.col("fault").isNull()
        is_continuation = F.col("page") > 0
        exprs = {
            **{name: F.col(name) for name in ("parent", "page", "place", "row")},
            "document": F.when(is_continuation, document_hash).otherwise(
                F.col("document")
            ),
            "above": F.when(
                is_continuation | F.lit(bool(tree.children)), F.col("above")
            ),
        }
        if tree.children:
            exprs |= {"rank": F.col("rank"), "serial": row_id}
        assigned_cols = [
            F.when(is_assigned, expr).alias(name) for name, expr in exprs.items()
        ]
        orphan_col = F.when(~is_assigned, F.col("given")).alias("given")
        classified_df = save(
            paged_df.select(*assigned_cols, orphan_col, "fault"), compression="zstd"
        )
        self.placed[tree.item] = classified_df.filter(is_assigned).drop(
            "given", "fault"
        )
        error_cols = (
            [F.col("fault").alias(unique_column_name("fault", table.columns))]
            if validator
            else []
        )
        self.orphans[tree.item] = classified_df.filter(~is_assigned).select(
            "given.*", *error_cols
        )

    def _node(
        self,
        tree: Tree,
        values: Mapping[str, Column],
        child_arrays: Mapping[str, Column],
    ) -> Column:
        """Build a nested row struct. Columns missing from ``values`` are null, and missing child arrays are empty."""
        row_schema = self.placed[tree.item].schema["row"].dataType
        fields = {
            field.name: values.get(field.name, F.lit(None).cast(field.dataType))
            for field in row_schema
        }
        for child in tree.children:
            fields[unique_column_name(child.item, fields)] = child_arrays.get(
                child.item, F.array().cast(self.list_types[child.item])
            )
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def _parts(self, path: Sequence[Tree]) -> DataFrame:
        """Select an item's assigned rows for the union, suffixing columns of item-specific types with the item ID."""
        tree = path[-1]
        item_id = self.numbers[path[-1].item]
        item_exprs = (
            ["serial", f"row AS row_{item_id}"]
            if tree.children
            else [f"row AS node_{item_id}"]
        )
        item_exprs += (
            [f"IF(page > 0 AND place = 0, above, NULL) AS above_{item_id}"]
            if len(path) > 1
            else []
        )
        return self.placed[tree.item].selectExpr(
            "document", f"{item_id} AS item", "parent", "page", "place", *item_exprs
        )

    def _folded(self, parts_df: DataFrame, tree: Tree) -> DataFrame:
        """Convert an item's rows to nodes holding the first page of each child array. Other rows pass through."""
        item_id = self.numbers[tree.item]
        item_col = F.col("item")
        child_ids = {child.item: self.numbers[child.item] for child in tree.children}
        is_member = item_col.isin(*child_ids.values()) & (F.col("page") == 0)
        parent_key = F.when(is_member, F.col("parent")).when(
            item_col == item_id, F.col("serial")
        )
        passthrough_keys = [
            F.when(parent_key.isNull(), F.col(name)).alias(f"_{name}")
            for name in ("parent", "item", "page", "place")
        ]
        payload_cols = parts_df.drop("document").columns
        array_cols = {name: f"list_{child_id}" for name, child_id in child_ids.items()}
        grouped_df = parts_df.groupBy(
            "document", parent_key.alias("holder"), *passthrough_keys
        ).agg(
            F.first(
                F.when(~is_member, F.struct(*payload_cols)), ignorenulls=True
            ).alias("own"),
            *[
                _collect_member_nodes(
                    is_member & (item_col == child_id), f"node_{child_id}"
                ).alias(array_cols[name])
                for name, child_id in child_ids.items()
            ],
        )
        self.list_types |= {
            name: grouped_df.schema[column].dataType
            for name, column in array_cols.items()
        }
        row_field = f"row_{item_id}"
        values = {
            name: F.col("own")[row_field][name]
            for name in parts_df.schema[row_field].dataType.names
        }
        node = self._node(
            tree, values, {name: F.col(column) for name, column in array_cols.items()}
        )
        node_col = F.when(F.col("own.item") == item_id, node).alias(f"node_{item_id}")
        return grouped_df.select("document", "own.*", node_col).drop(row_field)

    def _continuation(self, path: Sequence[Tree]) -> Column:
        item_id = self.numbers[path[-1].item]
        child_nodes = F.col(f"list_{item_id}")
        ancestors = F.col(f"above_{item_id}")
        for depth in reversed(range(len(path) - 1)):
            identity = {
                name: ancestors[f"level_{depth}"][name]
                for name in path[depth].identity()
            }
            node = self._node(
                path[depth], identity, {path[depth + 1].item: child_nodes}
            )
            child_nodes = F.array(node)
        return node

    def documents(self) -> DataFrame:
        """Return each document as a ``node``, with the item it ``continues`` and that array's ``page``."""
        union_df = reduce(
            lambda left, right: left.unionByName(right, True),
            map(self._parts, self.paths),
        )
        parents = [
            path[-1]
            for path in sorted(self.paths, key=len, reverse=True)
            if path[-1].children
        ]
        partitioned_df = union_df.repartition(
            choose_partition_count(union_df, PARTS_PER_TASK), "document"
        )
        parts_df = reduce(self._folded, parents, partitioned_df)
        item_col = F.col("item")
        descendant_paths = dict(enumerate(self.paths[1:], 1))
        pages_df = parts_df.groupBy("document", "item", "parent", "page").agg(
            F.first("node_0").alias("root"),
            *[
                F.first(f"above_{item_id}", ignorenulls=True).alias(f"above_{item_id}")
                for item_id in descendant_paths
            ],
            *[
                _collect_member_nodes(item_col == item_id, f"node_{item_id}").alias(
                    f"list_{item_id}"
                )
                for item_id in descendant_paths
            ],
        )
        continued_item = F.coalesce(
            *[
                F.when(item_col == item_id, path[-1].item)
                for item_id, path in descendant_paths.items()
            ]
        )
        node = F.coalesce(
            "root",
            *[
                F.when(item_col == item_id, self._continuation(path))
                for item_id, path in descendant_paths.items()
            ],
        )
        return pages_df.select(
            continued_item.alias("continues"), "page", node.alias("node")
        )


def nest_tree(
    tables: Mapping[str, DataFrame],
    tree: Tree,
    page_size: int = PAGE_SIZE,
    stored_as: Mapping[str, Sequence[Column]] | None = None,
    validators: Mapping[str, Validator] | None = None,
) -> NestingResult:
    """Nest every root row, and every row whose join keys match a nested parent row. Null keys never match.

    Each row, including duplicates, appears once in either the documents or the orphans. It keeps all its columns unless
    ``stored_as`` specifies a projection for its item, which is then used for storage, joining and sorting. A document
    holds at most ``page_size ** depth`` rows of an item, where ``depth`` is the depth of the tree.

    ``validators`` may reject rows of non-root items. Rejected rows are added to their item's orphans, which then have
    an extra trailing column: the validation error, or null for a row that only lacks a parent.
    """
    if page_size < 1:
        raise ValueError("A page must hold at least one row")
    builder = _DocumentBuilder(list(tree.paths()), page_size)
    output_cols = {
        item: (stored_as or {}).get(item, list(map(named, df.columns)))
        for item, df in tables.items()
    }
    if not tree.children:
        return NestingResult(tables[tree.item].select(*output_cols[tree.item]), {})
    for path in builder.paths:
        builder.place(
            tables[path[-1].item],
            path,
            output_cols[path[-1].item],
            (validators or {}).get(path[-1].item),
        )

    documents_df = builder.documents()
    existing_names = documents_df.schema["node"].dataType.names
    metadata_cols = [
        F.col(name).alias(unique_column_name(name, existing_names))
        for name in ("continues", "page")
    ]
    return NestingResult(documents_df.select(*metadata_cols, "node.*"), builder.orphans)


def unnest_rows(documents_df: DataFrame, tree: Tree, item: str) -> DataFrame:
    """Return each ``row`` of an item once, with its ``root`` identity and its ``page``. Requires no shuffle."""
    path = {path[-1].item: path for path in tree.paths()}[item]
    root = F.struct(*map(named, tree.identity() or documents_df.columns)).alias("root")
    if not tree.children:
        return documents_df.select(
            root, F.lit(0).alias("page"), F.struct("*").alias("row")
        )
    continued_item, page, *data_cols = map(named, documents_df.columns)
    # Skip continuations of items outside the path, where this item's rows are only ancestor placeholders.
    filtered_df = documents_df.filter(
        continued_item.isNull() | continued_item.isin([node.item for node in path])
    )
    rows_df = filtered_df.select(
        root,
        F.when(continued_item == item, page).otherwise(0).alias("page"),
        F.struct(*data_cols).alias("row"),
    )
    for parent, child in zip(path, path[1:]):
        array_fields = rows_df.schema["row"].dataType.names[-len(parent.children) :]
        rows_df = rows_df.withColumn(
            "row", F.explode(F.col("row")[array_fields[parent.children.index(child)]])
        )
    names = rows_df.schema["row"].dataType.names
    return rows_df.withColumn(
        "row",
        F.struct(*_fields(F.col("row"), names[: len(names) - len(path[-1].children)])),
    )
