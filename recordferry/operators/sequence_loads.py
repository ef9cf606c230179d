"""Incremental table loads with surrogate keys allocated from shared sequences."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions.columns import named, row_hash
from recordferry.functions.keys import KEYS, entity_keys
from recordferry.operators.contracts import (
    Attribute,
    get_attributes,
    names_by_position,
    fill_sequence_values,
)
from recordferry.operators.dedupe import greatest_per_key
from recordferry.sources.datasets import Dataset
from recordferry.sources.keyed import KeyedStore
from recordferry.sources.sequences import Sequences
from recordferry.workspace import materialize_with_metric, save, temporary_steps

log = logging.getLogger(__name__)

ALLOCATION_RUN_COLUMN = "drawn_in_run"


def _row_key(key_cols: Sequence[str]) -> Column:
    """Serialize the key as a collision-free string, or null if any key column is null."""
    parts = F.array(*[named(name).cast("string") for name in key_cols])
    return (
        parts[0]
        if len(key_cols) == 1
        else F.when(F.size(F.array_compact(parts)) == len(key_cols), F.to_json(parts))
    )


class SequencedStore:
    """Keyed tables, named after their contract items, and the ``sequences`` that supply their surrogate keys."""

    def __init__(self, store: KeyedStore, sequences: Sequences | None = None):
        self.store = store
        self.sequences = sequences or Sequences(
            store.spark, f"{store.path}/loads/sequences"
        )

    def read(self, table_name: str) -> DataFrame:
        """Return the latest row per key, with its sequence values and the ID of the run that allocated them."""
        return self.store[table_name].read().drop(*KEYS)

    def keyless(self, table_name: str, run_id: str) -> Dataset:
        """Return the dataset where a run quarantined rows with a null key column, if there were any."""
        return Dataset(
            self.store.spark,
            f"{self.store.path}/loads/keyless/{table_name}/run-{quote(str(run_id), safe='')}",
        )

    def load(
        self,
        tables: Mapping[str, DataFrame],
        contract: DataFrame,
        run_id: str,
        version_cols: Sequence[str] = (),
    ) -> None:
        """Upsert one run's tables into the store, allocating a value for every sequence attribute of each new key.

        Each table must contain the contract's key columns. Values are allocated in the given table order, by
        ascending key and without gaps. A new row that already has a value keeps it, and the sequence advances past
        it. An existing key keeps its sequence values. Its row is replaced only by one with greater ``version_cols``,
        so a table without those columns keeps the first row stored. The load is therefore idempotent and unaffected
        by duplicate rows or row order, and rerunning an interrupted run completes it with the same values.
        """
        attributes_by_table = {
            table_name: get_attributes(contract, table_name) for table_name in tables
        }
        for table_name, df in tables.items():
            if not (
                key_cols := names_by_position(attributes_by_table[table_name])
            ) or set(key_cols) - set(df.columns):
                raise ValueError(
                    f"{table_name} needs a key in the contract, and its rows must have those columns"
                )
            if reserved_cols := {*KEYS, ALLOCATION_RUN_COLUMN} & set(df.columns):
                raise ValueError(
                    f"The store needs these column names of {table_name} for itself: {sorted(reserved_cols)}"
                )
        for table_name, df in tables.items():
            with temporary_steps(self.store.spark):
                self._load_table(
                    df,
                    attributes_by_table[table_name],
                    str(run_id),
                    [name for name in version_cols if name in df.columns],
                )

    def _load_table(
        self,
        df: DataFrame,
        attributes: Sequence[Attribute],
        run_id: str,
        version_cols: Sequence[str],
    ) -> None:
        table_name = attributes[0].item
        key_cols = names_by_position(attributes)
        table = self.store[table_name]
        sequence_attributes = [
            attribute for attribute in attributes if attribute.is_counted()
        ]
        allocated_cols = [
            *[attribute.attribute for attribute in sequence_attributes],
            ALLOCATION_RUN_COLUMN,
        ]
        if not (null_key_df := df.filter(_row_key(key_cols).isNull())).isEmpty():
            log.warning(
                "%s: set aside %d rows without a key",
                table_name,
                self.keyless(table_name, run_id).replace(null_key_df).count(),
            )

        version = F.struct(F.lit(0).alias("_"), *map(named, version_cols))
        incoming_df = df.filter(_row_key(key_cols).isNotNull()).select(
            *entity_keys(F.lit(table_name), _row_key(key_cols)),
            version.alias("age"),
            row_hash(df).alias("tie"),
            F.struct("*").alias("row"),
        )
        upserts_df = greatest_per_key(incoming_df, KEYS, ["age", "tie"])
        if table.exists():
            existing_df = table.lookup(incoming_df).select(
                *KEYS,
                version.alias("stored_age"),
                F.struct(*map(named, allocated_cols)).alias("drawn"),
            )
            upserts_df = upserts_df.join(existing_df, KEYS, "left").filter(
                "drawn IS NULL OR age > stored_age"
            )
            upserts_df, (upsert_count, update_count) = materialize_with_metric(
                save, upserts_df, F.struct(F.count("*"), F.count("drawn"))
            )
            if not upsert_count:
                return
            inserts_df = upserts_df.filter("drawn IS NULL")
        else:
            inserts_df, update_count = save(upserts_df), 0

        entities_df = inserts_df.select(
            *KEYS, "row.*", F.lit(run_id).alias(ALLOCATION_RUN_COLUMN)
        )
        for attribute in sequence_attributes:
            entities_df = fill_sequence_values(
                entities_df, attribute, key_cols, run_id, self.sequences
            )
        if update_count:
            payload_cols = [
                F.col("row")[name].alias(name)
                for name in df.columns
                if name not in allocated_cols
            ]
            entities_df = entities_df.unionByName(
                upserts_df.filter("drawn IS NOT NULL").select(
                    *KEYS, *payload_cols, "drawn.*"
                )
            )
        table.apply(entities_df)
