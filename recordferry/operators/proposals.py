"""Draft a contract for tables that lack one by inferring primary keys and parent tables from their data."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordferry.operators.contracts import CONTRACT_SCHEMA, Attribute
from recordferry.operators.frames import create_local_dataframe
from recordferry.operators.inclusions import find_inclusion_dependencies
from recordferry.operators.unique_keys import minimal_keys
from recordferry.sources.datasets import Dataset
from recordferry.workspace import save, run_concurrently

log = logging.getLogger(__name__)


class KeyProposals(NamedTuple):
    """All minimal unique ``keys`` of each table, and the tables that have none."""

    keys: DataFrame
    keyless: list[str]


class ParentProposals(NamedTuple):
    """All candidate foreign keys (``links``), and the tables whose proposed foreign key is part of a cycle."""

    links: DataFrame
    cyclic: list[str]


def _update_contract(
    contract: Dataset,
    tables: Mapping[str, DataFrame],
    fields: Sequence[str],
    proposals: Mapping[tuple[str, str], tuple],
) -> None:
    """Set ``fields`` on the attributes in ``proposals``, and clear them on the tables' other attributes.

    The rest of an existing contract is preserved. Missing columns are added without a type, so they load unchanged.
    """
    join_keys = ["item", "attribute"]
    spark = contract.spark
    draft_attributes = [
        Attribute(
            table_name,
            ordinal,
            col_name,
            "",
            **dict(zip(fields, proposals.get((table_name, col_name), ()))),
        )
        for table_name, df in tables.items()
        for ordinal, col_name in enumerate(df.columns, 1)
    ]
    updated_df = draft_df = create_local_dataframe(
        spark, draft_attributes, CONTRACT_SCHEMA
    )
    if contract.exists():
        existing_df = contract.read()
        is_target_table = F.col("item").isin(list(tables))
        target_df = existing_df.filter(is_target_table)
        if (
            duplicate := target_df.groupBy("item", "ordinal")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(
                f"The contract has several items named {duplicate.item!r}; amend a copy that has only one"
            )
        merged_df = target_df.drop(*fields).join(
            draft_df.select(*join_keys, *fields), join_keys, "left"
        )
        max_ordinal_df = target_df.groupBy("item").agg(F.max("ordinal").alias("last"))
        added_df = draft_df.join(target_df, join_keys, "left_anti").join(
            max_ordinal_df, "item", "left"
        )
        added_df = added_df.withColumn(
            "ordinal", F.expr("ordinal + coalesce(last, 0)")
        ).drop("last")
        updated_df = (
            existing_df.filter(~is_target_table)
            .unionByName(merged_df, True)
            .unionByName(added_df, True)
        )
    contract.replace(updated_df)


def propose_keys(tables: Mapping[str, DataFrame], contract: Dataset) -> KeyProposals:
    """Find each table's ``minimal_keys`` and write the first to the contract, replacing any existing key.

    ``key_columns`` holds a key's comma-separated column names, in table order.
    """
    keys_by_table = dict(
        zip(tables, run_concurrently(contract.spark, minimal_keys, tables.values()))
    )
    key_positions = {
        (table_name, col_name): (position,)
        for table_name, keys in keys_by_table.items()
        if keys
        for position, col_name in enumerate(keys[0], 1)
    }
    _update_contract(contract, tables, ["key_position"], key_positions)
    if keyless_tables := [
        table_name for table_name, keys in keys_by_table.items() if not keys
    ]:
        log.warning("These tables have no key: %s", ", ".join(keyless_tables))
    key_rows = [
        (table_name, ",".join(key), len(key), key == keys[0])
        for table_name, keys in keys_by_table.items()
        for key in keys
    ]
    schema = (
        "table_name string, key_columns string, column_count int, is_proposed boolean"
    )
    return KeyProposals(
        create_local_dataframe(contract.spark, key_rows, schema), keyless_tables
    )


def _find_tables_in_cycles(parent_by_table: Mapping[str, str]) -> list[str]:
    def is_in_cycle(start: str) -> bool:
        table = start
        return any(
            (table := parent_by_table.get(table)) == start for _ in parent_by_table
        )

    return sorted(filter(is_in_cycle, parent_by_table))


def propose_parents(
    tables: Mapping[str, DataFrame], contract: Dataset, share: float = 0.9
) -> ParentProposals:
    """Find inclusion dependencies and replace each table's parent in the contract with the proposed one.

    Among a table's links to a same-named column in another table, ``is_proposed`` marks the one with the fewest orphan
    rows. Ties are broken by parent table, then column, ascending. Links that form a cycle are left out of the contract.
    """
    is_name_match = F.expr(
        "child_column = parent_column AND child_table != parent_table"
    )
    ranking_window = Window.partitionBy("child_table").orderBy(
        ~is_name_match, "orphan_rows", "parent_table", "parent_column"
    )
    links_df = save(
        find_inclusion_dependencies(tables, share).withColumn(
            "is_proposed", is_name_match & (F.row_number().over(ranking_window) == 1)
        )
    )
    proposed_links = links_df.filter("is_proposed").collect()
    if cyclic_tables := _find_tables_in_cycles(
        {link.child_table: link.parent_table for link in proposed_links}
    ):
        log.warning(
            "The proposed parents of these tables form a cycle, and are left out: %s",
            ", ".join(cyclic_tables),
        )
    parents = {
        link[:2]: (link.parent_table, link.parent_column)
        for link in proposed_links
        if link.child_table not in cyclic_tables
    }
    _update_contract(contract, tables, ["parent_item", "parent_attribute"], parents)
    return ParentProposals(links_df, cyclic_tables)
