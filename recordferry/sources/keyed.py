"""Keyed tables: entities identified by a partition key and a row key, stored as plain Parquet.

Files cover sorted key ranges, with one folder per hash bucket of the partition key. A partition scan
reads one folder, a row key range scan skips row groups using their statistics, and a heavily skewed
partition is still written by many tasks.

Tables are merge-on-read: a full snapshot followed by changesets, so an upsert writes only its changes.
Small changesets are compacted as they accumulate, and the snapshot is rewritten only once they exceed its size.
When there are too many keys to broadcast, a Bloom filter prefilters the stored rows before the join.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordferry.functions.columns import named
from recordferry.functions.keys import KEYS, PARTITION_KEY, ROW_KEY, in_prefix_range
from recordferry.operators.bloom import build_bloom_filter
from recordferry.operators.dedupe import greatest_per_key
from recordferry.operators.frames import can_broadcast_keys, is_broadcastable
from recordferry.operators.skew import (
    SPLIT_COLUMN,
    join_lookup,
    get_split_columns,
    salted_join,
)
from recordferry.sources.datasets import (
    BUCKET_COLUMN,
    WRITE_ID_COLUMN,
    Dataset,
    Folder,
    bucket_for_key,
    estimate_bucket_count,
)
from recordferry.workspace import (
    checkpoint,
    materialize_with_metric,
    save,
    scratch_path,
    run_concurrently,
)

log = logging.getLogger(__name__)

DELETED_COLUMN = "_deleted"
IS_NEW_COLUMN = "_new"
MAX_CHANGE_SETS = 32
# Approximate size limit for a pushed-down IN list. Larger sets use min/max bounds; the join does the exact match.
MAX_IN_LIST_VALUES = 256
# A large delete that covers at least this fraction of a table rewrites the snapshot instead of writing tombstones.
COMPACTION_RATIO = 1 / 8
# Parquet sizes each Bloom filter to its row group, choosing among this many candidate sizes.
ADAPTIVE_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number": 8,
}


class LoadReport(NamedTuple):
    """Counts of the source rows read and entities written by a load."""

    store_table: str
    rows_read: int
    rows_written: int


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new incoming fields to the stored schema. Raise ``TypeError`` if an existing field changes type."""
    for field in incoming:
        if (
            field.name in stored.names
            and stored[field.name].dataType.simpleString()
            != field.dataType.simpleString()
        ):
            raise TypeError(
                f"Property {field.name} is stored as {stored[field.name].dataType.simpleString()}"
            )
    return StructType(
        [
            *stored.fields,
            *[field for field in incoming if field.name not in stored.names],
        ]
    )


def _build_changeset(
    entities: DataFrame | None, deleted: DataFrame | None
) -> DataFrame:
    """Combine upserted entities and deleted keys into one changeset. A null key fails the write."""
    dfs = (
        [] if entities is None else [entities.withColumn(DELETED_COLUMN, F.lit(False))]
    )
    dfs += (
        []
        if deleted is None
        else [deleted.select(*KEYS, F.lit(True).alias(DELETED_COLUMN))]
    )
    changes = (
        dfs[0]
        if len(dfs) == 1
        else dfs[0].unionByName(dfs[1], allowMissingColumns=True)
    )
    if any(dict(changes.dtypes).get(key) != "string" for key in KEYS):
        raise TypeError(f"Entities need the text columns {PARTITION_KEY} and {ROW_KEY}")
    non_null_keys = {
        key: F.coalesce(key, F.raise_error(f"An entity has a null {key}"))
        for key in KEYS
    }
    return changes.withColumns({**non_null_keys, IS_NEW_COLUMN: F.lit(True)})


def _count_folders_to_keep(sizes: Sequence[int]) -> int:
    """Return how many leading folders the next write retains. The rest are compacted into its output."""
    if sum(sizes[1:]) > sum(sizes[:1]):
        return 0
    return 1 if len(sizes) > MAX_CHANGE_SETS else len(sizes)


def _build_pushdown_filter(values: DataFrame, commit: dict) -> Column:
    """Build a pushdown predicate that matches every row with one of the ``values``, with few false positives."""
    names = values.columns
    bucket = bucket_for_key(F.col(PARTITION_KEY), commit["buckets"])
    stats = [
        F.struct(F.min(name), F.max(name), F.approx_count_distinct(name))
        for name in names
    ]
    buckets = F.collect_set(bucket if PARTITION_KEY in names else F.lit(0))
    *stats, bucket_ids, row_count = values.agg(*stats, buckets, F.count("*")).first()
    condition = (
        F.col(BUCKET_COLUMN).isin(bucket_ids) if PARTITION_KEY in names else F.lit(True)
    )
    for name, (min_value, max_value, count) in zip(names, stats):
        condition &= F.col(name).between(min_value, max_value)
        if count <= MAX_IN_LIST_VALUES:
            condition &= F.col(name).isin(values.agg(F.collect_set(name)).first()[0])
    if (
        all(count <= MAX_IN_LIST_VALUES for *_, count in stats)
        or row_count >= sum(commit["sizes"])
        or is_broadcastable(values)
    ):
        return condition
    stored_schema = StructType.fromJson(commit["schema"])
    return condition & build_bloom_filter(
        values.select(
            [F.col(name).try_cast(stored_schema[name].dataType) for name in names]
        ),
        row_count,
    )


def _exclude_keys(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Anti-join ``rows`` with at most ``count`` keys, using a sort-merge join if there are too many to broadcast."""
    return rows.join(
        keys if can_broadcast_keys(rows.sparkSession, count) else keys.hint("merge"),
        KEYS,
        "left_anti",
    )


def _filter_unchanged_rows(
    snapshot: DataFrame, changed_keys: DataFrame, count: int
) -> DataFrame:
    """Return rows whose key is not in ``changed_keys``. Rows that miss the Bloom filter bypass the shuffle."""
    if can_broadcast_keys(snapshot.sparkSession, count) and is_broadcastable(
        changed_keys
    ):
        return _exclude_keys(snapshot, changed_keys, count)
    maybe_changed = build_bloom_filter(changed_keys, count)
    return snapshot.filter(~maybe_changed).unionByName(
        _exclude_keys(snapshot.filter(maybe_changed), changed_keys, count)
    )


class KeyedTable:
    """A table in the keyed store. It is created on first write, and every write is atomic.

    The number of ``buckets`` is estimated from the data size unless specified. Writes add Parquet Bloom filters
    on the row key and the ``searchable`` properties, which ``find`` uses to skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        searchable: Sequence[str] = (),
    ):
        self.folder = Folder(spark, path)
        self._new_buckets = buckets
        self._bloom_filters = {
            f"parquet.bloom.filter.enabled#{name}": True
            for name in (ROW_KEY, *searchable)
        }

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.folder.exists()

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.folder.scan(
            folders,
            StructType([*schema.fields])
            .add(DELETED_COLUMN, "boolean")
            .add(BUCKET_COLUMN, "integer"),
        )

    def _entities(
        self, commit: dict, key_filter: Column, is_scan: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        snapshot_folder, *change_folders = commit["folders"]
        entities = self._scan([snapshot_folder], schema).filter(key_filter)
        if change_folders:
            changes = self._scan(change_folders, schema).filter(key_filter)
            latest_changes = (
                changes
                if len(change_folders) == 1
                else greatest_per_key(changes, KEYS, [WRITE_ID_COLUMN])
            )
            changed_keys = changes.select(KEYS)
            count = sum(commit["sizes"][1:])
            unchanged_df = (
                _filter_unchanged_rows(entities, changed_keys, count)
                if is_scan
                else _exclude_keys(entities, changed_keys, count)
            )
            entities = unchanged_df.unionByName(
                latest_changes.filter(~F.col(DELETED_COLUMN))
            )
        return entities.select(*map(named, schema.names))

    def read(
        self, partition: str | None = None, prefix: str | None = None
    ) -> DataFrame:
        """Read entities, optionally filtered by partition key and row key prefix."""
        commit = self.folder.current()
        key_filter = F.lit(True)
        if partition is not None:
            key_filter &= F.col(BUCKET_COLUMN) == bucket_for_key(
                F.lit(partition), commit["buckets"]
            )
            key_filter &= F.col(PARTITION_KEY) == partition
        if prefix is not None:
            key_filter &= in_prefix_range(F.col(ROW_KEY), prefix)
        return self._entities(commit, key_filter, is_scan=prefix is None)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the entities with the given keys, pruning folders and row groups that cannot contain them."""
        commit = self.folder.current()
        keys = keys.select(KEYS)
        return self._entities(commit, _build_pushdown_filter(keys, commit)).join(
            keys.distinct(), KEYS, "left_semi"
        )

    def find(self, values: DataFrame) -> DataFrame:
        """Like ``lookup``, but match ``values`` against a single key or property column."""
        commit, (name,) = self.folder.current(), values.columns
        pushdown_filter = _build_pushdown_filter(values, commit)

        def filter_by_values(rows: DataFrame) -> DataFrame:
            return salted_join(
                rows, values.distinct(), [name], "left_semi", KEYS
            ).select(rows.columns)

        if name in KEYS or len(commit["folders"]) == 1:
            return filter_by_values(self._entities(commit, pushdown_filter))
        # A matching version may be stale, so look up the current entity for each matched key and filter again.
        versions = self._scan(commit["folders"], StructType.fromJson(commit["schema"]))
        return filter_by_values(
            self.lookup(
                save(filter_by_values(versions.filter(pushdown_filter)).select(KEYS))
            )
        )

    def largest_partition(self) -> str | None:
        """Return the partition key with the most entities (the lowest key on ties), or None if the table is empty."""
        largest = (
            self.read()
            .groupBy(PARTITION_KEY)
            .count()
            .orderBy(F.desc("count"), PARTITION_KEY)
            .first()
        )
        return largest and largest[PARTITION_KEY]

    def _state_for(self, changes: DataFrame) -> tuple[dict, StructType]:
        """Return the latest commit (empty for a new table) and the table's schema after applying ``changes``."""
        schema = changes.drop(DELETED_COLUMN, IS_NEW_COLUMN).schema
        empty_commit = {
            "number": 0,
            "folders": [],
            "sizes": [],
            "schema": schema.jsonValue(),
        }
        commit = self.folder.current() if self.exists() else empty_commit
        return commit, _merge_schemas(StructType.fromJson(commit["schema"]), schema)

    def apply(
        self, entities: DataFrame | None = None, deleted: DataFrame | None = None
    ) -> int:
        """Upsert whole ``entities``, remove the ``deleted`` keys, and return the number of changes.

        Keys must be unique across both inputs; use ``upsert`` for rows that may have duplicate keys.
        """
        changes = _build_changeset(entities, deleted)
        commit, schema = self._state_for(changes)

        retained_count = _count_folders_to_keep(commit["sizes"])
        folders = commit["folders"][:retained_count]
        sizes = commit["sizes"][:retained_count]
        if folders_to_compact := commit["folders"][retained_count:]:
            combined_df = changes.unionByName(
                self._scan(folders_to_compact, schema), allowMissingColumns=True
            )
            changes = greatest_per_key(
                combined_df, KEYS, [IS_NEW_COLUMN, WRITE_ID_COLUMN]
            ).drop(WRITE_ID_COLUMN)

        buckets = (
            commit["buckets"]
            if folders
            else self._new_buckets or estimate_bucket_count(changes)
        )
        folder = self.folder.new_subfolder()
        rows_written, change_count = self._write(
            changes, folder, buckets, keep_deletions=bool(folders)
        )
        if change_count or folders_to_compact or not folders:
            folders = [*folders, folder]
            sizes = [*sizes, rows_written]
        self.folder.make_current(
            folders,
            commit["number"],
            sizes=sizes,
            buckets=buckets,
            schema=schema.jsonValue(),
        )
        return change_count

    def supersede(
        self, entities: DataFrame, replaced_keys: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``entities``, delete any ``replaced_keys`` not among them, and return the materialized entities.

        Entities from ``colocate`` are sorted and written without another shuffle, unless compaction is due.
        Their files may then have overlapping key ranges, which is fine for tables that are read by partition.
        """
        rows = entities.drop(SPLIT_COLUMN)
        changes = _build_changeset(rows, None)
        commit, schema = self._state_for(changes)
        folders = commit["folders"]
        sizes = commit["sizes"]
        if not get_split_columns(entities) or _count_folders_to_keep(sizes) < len(
            sizes
        ):
            rows, count = materialize_with_metric(save, rows, F.count("*"))
            self.apply(
                rows,
                (
                    None
                    if replaced_keys is None
                    else _exclude_keys(replaced_keys, rows.select(KEYS), count)
                ),
            )
            return rows

        buckets = (
            commit["buckets"]
            if folders
            else self._new_buckets or estimate_bucket_count(changes)
        )
        folder = self.folder.new_subfolder()
        count, _ = self._write(
            changes, folder, buckets, keep_deletions=False, in_place=True
        )
        written_df = self._scan([folder], schema).select(*map(named, rows.columns))
        if folders and replaced_keys is not None:
            tombstones = _build_changeset(
                None, _exclude_keys(replaced_keys, written_df.select(KEYS), count)
            )
            count += self._write(tombstones, folder, buckets, keep_deletions=True)[0]
        if count or not folders:
            folders = [*folders, folder]
            sizes = [*sizes, count]
        self.folder.make_current(
            folders,
            commit["number"],
            sizes=sizes,
            buckets=buckets,
            schema=schema.jsonValue(),
        )
        return (
            self._scan([folder], schema)
            .filter(~F.col(DELETED_COLUMN))
            .select(*map(named, rows.columns))
        )

    def compact(self) -> None:
        """Merge all changesets into the snapshot so that reads become plain scans."""
        commit = self.folder.current()
        if len(commit["folders"]) > 1:
            self._rewrite(commit, self._entities(commit, F.lit(True), is_scan=True))

    def _rewrite(self, commit: dict, entities: DataFrame) -> None:
        """Commit ``entities`` as a new snapshot with no changesets."""
        folder = self.folder.new_subfolder()
        buckets = self._new_buckets or estimate_bucket_count(entities)
        rows_written, _ = self._write(
            _build_changeset(entities, None), folder, buckets, keep_deletions=False
        )
        self.folder.make_current(
            [folder],
            commit["number"],
            sizes=[rows_written],
            buckets=buckets,
            schema=commit["schema"],
        )

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        buckets: int,
        keep_deletions: bool,
        in_place: bool = False,
    ) -> tuple[int, int]:
        """Write sorted key ranges; return the number of rows written and the number of new changes."""
        sort_columns = [BUCKET_COLUMN, *KEYS]
        should_write = F.lit(keep_deletions) | ~F.col(DELETED_COLUMN)
        metrics = Observation()
        bucketed_df = rows.withColumn(
            BUCKET_COLUMN, bucket_for_key(F.col(PARTITION_KEY), buckets)
        )
        (
            (bucketed_df if in_place else bucketed_df.repartitionByRange(*sort_columns))
            .observe(
                metrics,
                F.count(F.when(should_write, 1)).alias("stored"),
                F.count(IS_NEW_COLUMN).alias("changed"),
            )
            .filter(should_write)
            .drop(IS_NEW_COLUMN)
            .sortWithinPartitions(*sort_columns)
            .write.partitionBy(BUCKET_COLUMN)
            .options(**self._bloom_filters, **ADAPTIVE_BLOOM_FILTER_OPTIONS)
            .parquet(f"{self.folder.path}/{folder}", mode="append")
        )
        return metrics.get["stored"], metrics.get["changed"]

    def upsert(self, entities: DataFrame, order_by: Sequence[str] = ()) -> int:
        """Insert or replace whole entities: properties that a replacement omits become null.

        Rows are deduplicated by key, keeping the greatest by ``order_by`` and breaking ties on the other properties.
        """
        tiebreakers = [
            name for name in entities.columns if name not in (*KEYS, *order_by)
        ]
        return self.apply(greatest_per_key(entities, KEYS, [*order_by, *tiebreakers]))

    def rehome(self, entities: DataFrame) -> int:
        """Upsert entities by row key alone and return their count.

        An entity whose partition key has changed is deleted from its old partition in the same commit.
        """
        if not self.exists():
            return self.apply(entities)
        entities, count = materialize_with_metric(save, entities, F.count("*"))
        self.apply(
            entities,
            self.find(entities.select(ROW_KEY)).join(
                entities.select(KEYS), KEYS, "left_anti"
            ),
        )
        return count

    def newer(self, entities: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the latest incoming row per key by ``order_by``, unless the stored entity is at least as recent."""
        incoming_df = greatest_per_key(entities, KEYS, order_by)
        if not self.exists():
            return incoming_df
        stored_df = self.lookup(entities).select(
            *KEYS, F.struct(*order_by).alias("_stored")
        )
        is_newer = F.col("_stored").isNull() | (F.struct(*order_by) > F.col("_stored"))
        return (
            incoming_df.join(stored_df, KEYS, "left")
            .filter(is_newer)
            .select(*entities.columns)
        )

    def insert(
        self, entities: DataFrame, conflicts: Dataset, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Insert entities without overwriting existing ones, and return every input row with its ``status``.

        Rows whose key is already stored are marked ``exists``. For each new key, one row with the greatest
        ``order_by`` is ``accepted`` and the duplicates are ``repeated``. Rejected rows are written to ``conflicts``.
        """
        incoming_df = checkpoint(
            entities.withColumn("_offer", F.monotonically_increasing_id())
        )
        accepted_ids = greatest_per_key(
            incoming_df, KEYS, [*order_by, "_offer"]
        ).select(*KEYS, F.col("_offer").alias("_winner"))
        if self.exists():
            accepted_ids = accepted_ids.join(
                self.lookup(incoming_df).select(KEYS), KEYS, "left_anti"
            )
        status = (
            F.when(F.col("_winner").isNull(), "exists")
            .when(F.col("_winner") == F.col("_offer"), "accepted")
            .otherwise("repeated")
        )
        joined_df = join_lookup(
            incoming_df, accepted_ids, KEYS, "left", spread_by=["_offer"]
        )
        status_df = checkpoint(
            joined_df.select(*entities.columns, status.alias("status"))
        )
        conflicts.replace(status_df.filter(F.col("status") != "accepted"))
        self.apply(status_df.filter(F.col("status") == "accepted").drop("status"))
        return status_df

    def delete(self, partition: str, condition: Column) -> int:
        """Delete the entities in a partition that match ``condition`` and return their count."""
        if not self.exists():
            return 0
        commit = self.folder.current()
        rows_to_delete = self.read(partition).filter(condition)
        total_rows = sum(commit["sizes"])
        spark = self.folder.spark
        if (
            can_broadcast_keys(spark, total_rows)
            or can_broadcast_keys(spark, count := rows_to_delete.count())
            or count < COMPACTION_RATIO * total_rows
        ):
            return self.apply(deleted=rows_to_delete)
        should_delete = ((F.col(PARTITION_KEY) == partition) & condition).eqNullSafe(
            True
        )
        self._rewrite(
            commit,
            self._entities(commit, F.lit(True), is_scan=True).filter(~should_delete),
        )
        return count

    def replace_partition(self, partition: str, entities: DataFrame) -> None:
        """Overwrite a partition with ``entities``, which do not need a partition key column."""
        properties = [name for name in entities.columns if name != PARTITION_KEY]
        incoming_df = greatest_per_key(
            entities.select(F.lit(partition).alias(PARTITION_KEY), *properties), KEYS
        )
        stale_df = (
            self.read(partition).join(entities.select(ROW_KEY), ROW_KEY, "left_anti")
            if self.exists()
            else None
        )
        self.apply(incoming_df, stale_df)


class KeyedStore:
    """A folder of keyed tables. ``buckets`` applies to the tables that this object creates."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.buckets = buckets

    def __getitem__(self, name: str) -> KeyedTable:
        return self.table(name)

    def table(self, name: str, searchable: Sequence[str] = ()) -> KeyedTable:
        """Return the named table, configured to write Bloom filters for the ``searchable`` properties."""
        return KeyedTable(self.spark, f"{self.path}/{name}", self.buckets, searchable)

    @classmethod
    def scratch(cls, spark: SparkSession) -> KeyedStore:
        """Create an empty store in the shared scratch folder."""
        return cls(spark, scratch_path(spark, "store"))

    def load(
        self, name: str, entities: DataFrame, rows_read: int, may_move: bool = False
    ) -> LoadReport:
        """Upsert ``entities``, which must have unique keys, and report the read and write counts.

        With ``may_move``, entities whose partition key has changed are deleted from their old partition.
        """
        report = LoadReport(
            name,
            rows_read,
            self[name].rehome(entities) if may_move else self[name].apply(entities),
        )
        log.info("%s: read %d rows, wrote %d entities", *report)
        return report

    def copy_to(self, other: KeyedStore, names: Sequence[str]) -> KeyedStore:
        """Upsert the named tables into another store, e.g. to test a delete on a copy, and return that store."""
        run_concurrently(
            self.spark, lambda name: other[name].apply(self[name].read()), names
        )
        return other
