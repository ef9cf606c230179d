"""Incrementally update record tables and daily counts from the change feed."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordferry.functions.keys import KEYS, composite_key, entity_keys
from recordferry.functions.typed_values import cell_to_value
from recordferry.operators.dedupe import greatest_per_colocated_key
from recordferry.plans.records.feed import (
    CHANGE_ORDER,
    RECORD_ID_COLUMNS,
    as_entities,
    by_file,
    record_id,
    exclude_deletes,
)
from recordferry.plans.records.layouts import TYPE_COLUMNS, destinations, layout_tables
from recordferry.plans.records.mapping import route_records
from recordferry.plans.records.tables import typed_rows
from recordferry.session import overridden
from recordferry.sources.datasets import Dataset
from recordferry.sources.keyed import KeyedStore, KeyedTable
from recordferry.sources.slots import column_types, has_raw_cells
from recordferry.streaming.arrivals import Run
from recordferry.workspace import save

# The two layers of tables that one store can hold.
STAGE = "stage"
WAREHOUSE = "warehouse"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamedTables:
    """Record tables maintained by a stream, with the same read interface as ``TableSet``.

    Rows are upserted frequently, so they use a narrow schema that stores values in cells rather than slots.
    """

    def __init__(self, store: KeyedStore, layer: str = WAREHOUSE):
        self._rows = store[f"{layer}_rows"]
        self._progress = store[f"{layer}_progress"]
        self._columns = Dataset(store.spark, f"{store.path}/{layer}_columns")

    def rows(self, table_name: str | None = None) -> DataFrame:
        """Return the current rows of one table or, by default, of all tables and the quarantine."""
        return self._rows.read(table_name).drop(*KEYS)

    def headers(self, table_name: str | None = None) -> DataFrame:
        """Return the current rows with ``cells`` replaced by ``filled``, the names of the populated cells."""
        return (
            self.rows(table_name)
            .withColumn("cells", F.map_keys("cells"))
            .withColumnRenamed("cells", "filled")
        )

    def table(self, table_name: str) -> tuple[DataFrame, dict[str, Column]]:
        """Return a table's rows and a mapping from each column name to the expression that reads its cell."""
        df = self.rows(table_name)
        table_columns = self.columns().filter(F.col("table_name") == table_name)
        cells = {
            name: (F.col("cells")[name], data_type)
            for _, name, data_type in sorted(column_types(table_columns).collect())
        }
        return df, {
            name: cell if has_raw_cells(df) else cell_to_value(cell, data_type)
            for name, (cell, data_type) in cells.items()
        }

    def columns(self) -> DataFrame:
        """Return the column definitions of all tables."""
        return self._columns.read()

    def declare(self, columns: DataFrame) -> DataFrame:
        """Persist the column definitions on the first run and return the stored ones, keeping schemas consistent."""
        if not self._columns.exists():
            return self._columns.replace(columns)
        stored_columns = self.columns()
        if stored_columns.dtypes != columns.dtypes:
            raise ValueError(
                f"{self._columns.path} was begun by another kind of job; continue that or use a new store"
            )
        return stored_columns

    def apply(
        self, changes: DataFrame, to_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace all stored rows of each record that has a newer version in ``changes``.

        Rows are partitioned by table name, with rejected changes in the quarantine partition. Upserts
        and stale row deletions happen in a single write. Each record's latest version, including deletes, is
        saved to the progress table only afterwards, so a batch interrupted in between is reapplied. That table
        also holds per-table row counts, so stale keys can be derived without reading the stored rows.
        """
        keys = entity_keys(
            F.col("table_name"), composite_key(record_id(), "occurrence")
        )
        candidates = changes.withColumn("_is_stored", F.lit(False))
        stored_progress = None
        superseded_keys = None
        if self._progress.exists():
            stored_progress = save(
                self._progress.lookup(as_entities(changes)).drop(*KEYS)
            )
            stored_versions = stored_progress.select(
                *RECORD_ID_COLUMNS, *CHANGE_ORDER, F.lit(True).alias("_is_stored")
            )
            candidates = candidates.unionByName(
                stored_versions, allowMissingColumns=True
            )
        latest_records = greatest_per_colocated_key(
            by_file(candidates), RECORD_ID_COLUMNS, [*CHANGE_ORDER, "_is_stored"]
        )
        latest_changes = latest_records.filter("NOT _is_stored").drop("_is_stored")
        new_versions = save(latest_changes.select(*RECORD_ID_COLUMNS, *CHANGE_ORDER))
        if stored_progress is not None:
            previous_counts = stored_progress.join(
                new_versions.hint("merge"), RECORD_ID_COLUMNS, "left_semi"
            ).select(*RECORD_ID_COLUMNS, F.inline("row_counts"))
            superseded_keys = previous_counts.withColumn(
                "occurrence", F.explode(F.sequence(F.lit(1), "rows"))
            ).select(keys)
        upserted_df = self._rows.supersede(
            to_rows(latest_changes).select(*keys, "*"), superseded_keys
        )
        counts_by_table = (
            upserted_df.repartition(*RECORD_ID_COLUMNS)
            .groupBy(*RECORD_ID_COLUMNS, "table_name")
            .agg(F.max("occurrence").alias("rows"))
        )
        row_counts = counts_by_table.groupBy(RECORD_ID_COLUMNS).agg(
            F.collect_list(F.struct("table_name", "rows")).alias("row_counts")
        )
        self._progress.apply(
            as_entities(
                new_versions.join(row_counts.hint("merge"), RECORD_ID_COLUMNS, "left")
            )
        )


def maintain_record_tables(
    feed: DataFrame, layouts: DataFrame, store: KeyedStore, stream_config: Run
) -> StreamingQuery:
    """Incrementally maintain typed base, child and history rows, matching a batch split of the entire feed so far.

    Layouts are fixed on the first run. A different dictionary version requires a new store.
    """
    tables = StreamedTables(store)
    destinations_df = tables.declare(
        destinations(layout_tables(layouts, *TYPE_COLUMNS))
    )

    def to_rows(changes: DataFrame) -> DataFrame:
        return typed_rows(route_records(exclude_deletes(changes), destinations_df))

    return stream_config.start(feed, lambda batch_df: tables.apply(batch_df, to_rows))


def _update_daily_counts(changes: DataFrame, table: KeyedTable) -> None:
    """Add a batch's new changes to the stored counts. Each day stores its last ``batch`` so replays are idempotent."""
    group_keys = [*KEYS, "file_source", "day"]
    count_exprs = {
        "change_count": F.lit(1),
        "delete_count": F.col("source_deleted"),
        "history_count": F.col("is_history"),
    }
    aggregations = [
        *[F.sum(name).alias(name) for name in count_exprs],
        F.max("last_modify_ts").alias("last_modify_ts"),
    ]
    increments = changes.withColumns(
        {name: flag.cast("bigint") for name, flag in count_exprs.items()}
    )
    dated_df = increments.withColumn("day", F.to_date("modify_ts")).withColumnRenamed(
        "modify_ts", "last_modify_ts"
    )
    keyed_df = dated_df.select(*entity_keys(F.col("file_source"), F.col("day")), "*")
    daily_counts = save(
        keyed_df.groupBy(group_keys).agg(*aggregations, F.max("batch").alias("batch"))
    )
    if table.exists():
        stored_counts = table.lookup(daily_counts).withColumnRenamed("batch", "counted")
        grouped_counts = daily_counts.unionByName(
            stored_counts, allowMissingColumns=True
        ).groupBy(group_keys)
        daily_counts = grouped_counts.agg(
            *aggregations,
            F.max("batch").alias("batch"),
            F.max("counted").alias("counted"),
        )
        daily_counts = daily_counts.filter(~F.equal_null("batch", "counted")).drop(
            "counted"
        )
    table.apply(daily_counts)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def count_changes(
    feed: DataFrame,
    table: KeyedTable,
    stream_config: Run,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain change counts per file and day, ignoring duplicates no matter how late they arrive.

    The state holds only change ids. They are never evicted, so it is kept in RocksDB rather than on the heap.
    Each task deduplicates locally first, since ``dropDuplicates`` would shuffle all copies of a change to one task.
    Batches are identified by their timestamp, which is stable across replays. ``state_partitions`` is fixed
    on the first run and defaults to the session's number of shuffle partitions.
    """
    changes = feed.select(
        "change_id", "file_source", "modify_ts", "source_deleted", "is_history"
    )
    deduplicated_df = changes.mapInArrow(
        _deduplicate_batches, changes.schema
    ).dropDuplicates(["change_id"])
    timestamped_df = deduplicated_df.withColumn(
        "batch", F.unix_micros(F.current_timestamp())
    )
    state_conf = {STATE_STORE_SETTING: ROCKSDB_PROVIDER}
    if state_partitions is not None:
        state_conf["spark.sql.shuffle.partitions"] = str(state_partitions)
    with overridden(feed.sparkSession, state_conf):
        return stream_config.start(
            timestamped_df, lambda batch_df: _update_daily_counts(batch_df, table)
        )


def read_daily_counts(table: KeyedTable) -> DataFrame:
    """Return the daily counts written by ``count_changes``."""
    return table.read().drop(*KEYS, "batch")
