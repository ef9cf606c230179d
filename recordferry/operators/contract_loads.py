"""Load tables using a stored contract: fill defaults, validate, quarantine and nest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordferry.functions.columns import to_comparable, named, unique_column_name
from recordferry.operators.contracts import (
    Attribute,
    get_attributes,
    names_by_position,
    value_checks,
    with_defaults,
)
from recordferry.operators.ordering import groups_fit_tasks
from recordferry.operators.skew import salted_join
from recordferry.operators.trees import (
    PAGE_SIZE,
    Validator,
    Tree,
    nest_tree,
    unnest_rows,
)
from recordferry.sources.datasets import Dataset
from recordferry.sources.sequences import Sequences
from recordferry.workspace import save, run_concurrently, temporary_steps

LOADED = "loaded"
ORPHAN = "orphan"
# The last column of a quarantine table, holding the rejection reason.
OUTCOME = "_outcome"
# Reasons to reject a row based on its own values, in order of precedence.
VIOLATION_TYPES = ("missing", "duplicate_key", "too_long", "wrong_type")


class ContractLoadResult(NamedTuple):
    """The output of a load: nested ``documents`` per root item and a ``quarantine`` table per item."""

    trees: list[Tree]
    documents: dict[str, DataFrame]
    quarantine: dict[str, DataFrame]

    def rows(self, item: str) -> DataFrame:
        """Extract an item's rows from the stored documents using ``unnest_rows``."""
        (tree,) = [
            tree
            for tree in self.trees
            if any(path[-1].item == item for path in tree.paths())
        ]
        return unnest_rows(self.documents[tree.item], tree, item)


def build_trees(items: Mapping[str, Sequence[Attribute]]) -> list[Tree]:
    """Build the hierarchy declared by the items, with one tree per root item."""
    parents = {
        item: {attribute.parent_item for attribute in items[item]} - {None}
        for item in items
    }

    def build_subtree(item: str) -> Tree:
        attributes = items[item]
        keys = names_by_position(items[item])
        foreign_key = tuple(
            (attribute.attribute, attribute.parent_attribute)
            for attribute in attributes
            if attribute.parent_item
        )
        children = tuple(
            build_subtree(child) for child in sorted(items) if parents[child] == {item}
        )
        return Tree(
            item,
            keys,
            foreign_key,
            names_by_position(attributes, "sort_position") or keys,
            children,
        )

    trees = [build_subtree(item) for item in items if not parents[item]]
    if unreachable := sorted(
        items.keys() - {path[-1].item for tree in trees for path in tree.paths()}
    ):
        raise ValueError(
            f"Each item needs at most one parent, which is loaded too and is not its descendant: {unreachable}"
        )
    return trees


def read_load_result(
    contract: DataFrame, items: Sequence[str], path: str
) -> ContractLoadResult:
    """Read the documents and quarantine tables stored under ``path`` for the given items."""
    trees = build_trees({item: get_attributes(contract, item) for item in items})
    spark = contract.sparkSession
    documents = {
        tree.item: Dataset(spark, f"{path}/documents/{tree.item}").read()
        for tree in trees
    }
    return ContractLoadResult(
        trees,
        documents,
        {item: Dataset(spark, f"{path}/quarantine/{item}").read() for item in items},
    )


def _write_documents_and_quarantine(
    tables: Mapping[str, DataFrame],
    trees: Sequence[Tree],
    path: str,
    page_size: int,
    output_columns: Mapping[str, Sequence[Column]] | None = None,
    validators: Mapping[str, Validator] | None = None,
) -> None:
    """Write the ``given`` rows with no ``fault`` as nested documents, and quarantine invalid and orphan rows."""
    valid_tables = {
        item: df.filter("fault IS NULL").select("given.*")
        for item, df in tables.items()
    }
    outputs = {}
    spark = next(iter(tables.values())).sparkSession
    for item, df in tables.items():
        outcome = F.col("fault").alias(
            unique_column_name(OUTCOME, valid_tables[item].columns)
        )
        outputs[f"quarantine/{item}"] = df.filter("fault IS NOT NULL").select(
            "given.*", outcome
        )
    for tree in trees:
        outputs[f"documents/{tree.item}"], orphans = nest_tree(
            valid_tables, tree, page_size, output_columns, validators
        )
        for item, df in orphans.items():
            columns = list(map(named, df.columns))
            num_columns = len(valid_tables[item].columns)
            rejected_df = df.select(
                *columns[:num_columns],
                F.coalesce(*columns[num_columns:], F.lit(ORPHAN)),
            )
            outputs[f"quarantine/{item}"] = outputs[f"quarantine/{item}"].union(
                rejected_df
            )
    run_concurrently(
        spark,
        lambda name: Dataset(spark, f"{path}/{name}").replace(outputs[name]),
        outputs,
    )


def _wrap_unvalidated(df: DataFrame) -> DataFrame:
    return df.selectExpr("struct(*) AS given", "string(NULL) AS fault")


def nest_with_contract(
    tables: Mapping[str, DataFrame],
    contract: DataFrame,
    path: str,
    page_size: int = PAGE_SIZE,
) -> ContractLoadResult:
    """Nest tables unchanged using the contract's hierarchy (see ``trees``), quarantining only orphan rows."""
    trees = build_trees({item: get_attributes(contract, item) for item in tables})
    with temporary_steps(contract.sparkSession):
        _write_documents_and_quarantine(
            {item: _wrap_unvalidated(df) for item, df in tables.items()},
            trees,
            path,
            page_size,
        )
    return read_load_result(contract, list(tables), path)


def _cast_attribute(df: DataFrame, attribute: Attribute) -> Column:
    return attribute.typed(
        named(attribute.attribute), df.schema[attribute.attribute].dataType
    )


def _with_violation_flags(df: DataFrame, attributes: Sequence[Attribute]) -> DataFrame:
    """Add a flag for each row-level violation in the ``given`` struct, and a ``key`` column if a key is declared."""
    source_df = df.select("given.*")
    checks = [value_checks(source_df, attribute) for attribute in attributes]
    checks += [
        {"wrong_type": named(attribute.attribute).isNull()}
        for attribute in attributes
        if attribute.has_default()
    ]
    added_columns = [
        reduce(
            or_,
            [check[violation] for check in checks if violation in check],
            F.lit(False),
        ).alias(violation)
        for violation in VIOLATION_TYPES
    ]
    if key_attributes := [
        attribute for attribute in attributes if attribute.key_position
    ]:
        typed_keys = [
            _cast_attribute(source_df, attribute) for attribute in key_attributes
        ]
        # Values that fail the cast are distinguished by their string representation.
        invalid_keys = [
            F.when(value.isNull(), named(part.attribute).cast("string"))
            for part, value in zip(key_attributes, typed_keys)
        ]
        key = F.struct(
            *[
                part.alias(f"part_{index}")
                for index, part in enumerate([*typed_keys, *invalid_keys])
            ]
        )
        added_columns.append(
            to_comparable(key, source_df.select(key).schema[0].dataType).alias("key")
        )
    struct_column = unique_column_name("held", source_df.columns)
    return df.select("given.*", F.struct("*").alias(struct_column)).select(
        f"{struct_column}.*", *added_columns
    )


def _first_violation() -> Column:
    return F.coalesce(
        *[F.when(F.col(violation), violation) for violation in VIOLATION_TYPES]
    ).alias("fault")


def _validate_rows(df: DataFrame, attributes: Sequence[Attribute]) -> DataFrame:
    """Return each row as a ``given`` struct with its first violation in ``fault``. Defaults must already be filled."""
    flagged_df = _with_violation_flags(
        df.select(F.struct("*").alias("given")), attributes
    )
    if "key" in flagged_df.columns:
        keyed_df = flagged_df.drop("duplicate_key")
        duplicates_df = save(
            keyed_df.groupBy("key")
            .agg((F.count("*") > 1).alias("duplicate_key"))
            .filter("duplicate_key")
        )
        if not duplicates_df.isEmpty():
            flagged_df = salted_join(keyed_df, duplicates_df, ["key"], "left", ["key"])
    return flagged_df.select("given", _first_violation())


def _build_sibling_validator(
    df: DataFrame, attributes: Sequence[Attribute]
) -> Validator | None:
    """Build a validator that runs the ``_validate_rows`` checks during the parent join, avoiding a shuffle and a copy.

    Returns None unless the key includes the foreign key (so duplicates share a parent) and each group fits in a task.
    """
    foreign_key = {
        f"link_{attribute.ordinal}": attribute
        for attribute in attributes
        if attribute.parent_item
    }
    if not foreign_key or not all(
        attribute.key_position for attribute in foreign_key.values()
    ):
        return None
    if not groups_fit_tasks(
        df.select(
            [
                _cast_attribute(df, part).alias(name)
                for name, part in foreign_key.items()
            ]
        ),
        list(foreign_key),
    ):
        return None

    def validate(siblings_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*siblings_df.drop("given").columns, "key")
        flagged_df = _with_violation_flags(siblings_df, attributes).withColumn(
            "duplicate_key", F.count("*").over(key_window) > 1
        )
        return flagged_df.select(*siblings_df.columns, _first_violation())

    return validate


def load_with_contract(
    tables: Mapping[str, DataFrame],
    contract: DataFrame,
    path: str,
    run_time: datetime,
    run_id: str,
    page_size: int = PAGE_SIZE,
    sequences: Sequences | None = None,
) -> ContractLoadResult:
    """Fill defaults, quarantine rows that violate the contract, and write the rest as nested documents under ``path``.

    A quarantined row's ``_outcome`` is the first match in ``VIOLATION_TYPES``, or else ``orphan``, so rejecting a row
    also quarantines its descendants. Blanks count as missing except in string types, and a row that needs a default
    which cannot be cast is ``wrong_type``. Primary and foreign keys are compared, and loaded rows are stored, in their
    declared types. Columns outside the contract pass through unvalidated. Named sequences are also stored under
    ``path``, unless ``sequences`` is passed to share them across output locations.
    """
    items = {item: get_attributes(contract, item) for item in tables}
    spark = contract.sparkSession
    trees = build_trees(items)
    sequences = sequences or Sequences(spark, f"{path}/sequences")
    staged_tables = {}
    validators = {}
    output_columns = {}
    with temporary_steps(spark):
        for item, source_df in tables.items():
            declared_columns = {attribute.attribute for attribute in items[item]}
            attributes = [
                *items[item],
                *[
                    Attribute(item, 0, name, "")
                    for name in source_df.columns
                    if name not in declared_columns
                ],
            ]
            df = with_defaults(
                source_df,
                attributes,
                source_df.columns,
                run_time,
                run_id,
                True,
                sequences,
            )
            if validator := _build_sibling_validator(df, attributes):
                staged_tables[item], validators[item] = _wrap_unvalidated(df), validator
            else:
                staged_tables[item] = save(
                    _validate_rows(df, attributes), compression="zstd"
                )
            output_columns[item] = [
                _cast_attribute(df, attribute).alias(attribute.attribute)
                for attribute in attributes
            ]
        _write_documents_and_quarantine(
            staged_tables, trees, path, page_size, output_columns, validators
        )
    return read_load_result(contract, list(tables), path)
