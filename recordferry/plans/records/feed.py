"""Change feed processing. Each row is a full record image; changes may be late, duplicated or missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions.keys import KEYS, PARTITION_KEY, composite_key, entity_keys
from recordferry.functions.lists import let
from recordferry.functions.occurrences import (
    field_names,
    grouped_fields,
    pairs_to_text,
    text_to_pairs,
    values_by_name,
)
from recordferry.operators.dedupe import greatest_per_key, greatest_per_colocated_key
from recordferry.operators.ordering import with_preceding_max, with_previous_row
from recordferry.operators.skew import colocate
from recordferry.plans.dictionary.vocabulary import record_type_tag
from recordferry.sources.keyed import KeyedStore

RECORD_ID_COLUMNS = ["file_source", "is_history", "record_key"]
CHANGE_ORDER = ["modification_count", "change_id"]
# Audit columns for child rows; base rows also include the modification count.
CHILD_AUDIT_COLUMNS = ["dts_dttmsp", "create_ts", "modify_ts", "modify_id"]
AUDIT_COLUMNS = ["modification_count", *CHILD_AUDIT_COLUMNS]


def latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change for each record, including deletes."""
    return greatest_per_key(feed, RECORD_ID_COLUMNS, CHANGE_ORDER)


def exclude_deletes(changes: DataFrame) -> DataFrame:
    """Filter out deletes and add the record type ``tag``."""
    return changes.filter(~F.col("source_deleted")).withColumn(
        "tag", record_type_tag(F.col("record_type"))
    )


def live_records(feed: DataFrame) -> DataFrame:
    """Return the current image of each non-deleted record."""
    return exclude_deletes(latest_changes(feed))


def by_file(df: DataFrame) -> DataFrame:
    """Colocate rows by file and record so that merging, the layout join and the write share one shuffle."""
    return colocate(df, ["file_source"], RECORD_ID_COLUMNS)


def colocated_changes(feed: DataFrame) -> DataFrame:
    """Return the ``latest_changes``, partitioned with ``by_file``.

    An array of short pairs is mostly offsets and padding, so it is serialized to one string for the shuffle and sort.
    Arrays that would not round-trip losslessly are shuffled as is.
    """
    pairs, text = F.col("field_pairs"), F.col("_text")
    serialized = feed.withColumn("_text", pairs_to_text(pairs)).withColumn(
        "field_pairs", F.when(text.isNull(), pairs)
    )
    latest = greatest_per_colocated_key(
        by_file(serialized), RECORD_ID_COLUMNS, CHANGE_ORDER
    )
    return latest.withColumn(
        "field_pairs", F.coalesce(pairs, text_to_pairs(text))
    ).drop("_text")


def colocated_records(feed: DataFrame) -> DataFrame:
    """Return the ``live_records``, partitioned with ``by_file`` for a downstream layout join."""
    return exclude_deletes(colocated_changes(feed))


def record_fields(records: DataFrame) -> DataFrame:
    """Explode to one row per record and ``field_name``, with all ``field_values`` in order. Requires no shuffle."""
    return records.select("*", F.inline(grouped_fields(F.col("field_pairs")))).drop(
        "field_pairs"
    )


def record_id() -> Column:
    """Build a record's composite string key. The file name comes last so that it cannot cause key collisions."""
    return composite_key(
        "record_key", F.when(F.col("is_history"), "H").otherwise("C"), "file_source"
    )


def as_entities(changes: DataFrame) -> DataFrame:
    """Add each change's entity keys: the file as partition key and the record ID as row key."""
    return changes.select(*entity_keys(F.col("file_source"), record_id()), "*")


def merge_changes(feed: DataFrame, store: KeyedStore) -> None:
    """Upsert a batch of changes into the ``records`` table. Batches may overlap and arrive out of order.

    Deletes are kept as tombstones so that a late-arriving older change cannot restore a record. All change
    IDs are stored in ``changes`` and each ``change_count`` is recomputed from that table, so replays are
    idempotent, even after a failure between the two writes.
    """
    records = store["records"]
    change_log = store["changes"]
    batch_keys = feed.select(entity_keys(record_id(), F.col("change_id"))).distinct()
    change_log.apply(batch_keys)
    images = as_entities(feed)
    logged_changes = change_log.read()
    if records.exists():
        images = images.unionByName(records.lookup(images).drop("change_count"))
        logged_changes = change_log.find(batch_keys.select(PARTITION_KEY))
    counts = (
        logged_changes.groupBy(PARTITION_KEY).count().toDF("row_key", "change_count")
    )
    records.apply(
        greatest_per_key(images, ["row_key"], CHANGE_ORDER).join(counts, "row_key")
    )


def stored_records(store: KeyedStore) -> DataFrame:
    """Read the non-deleted records written by ``merge_changes``."""
    return store["records"].read().filter(~F.col("source_deleted")).drop(*KEYS)


def field_changes(feed: DataFrame) -> DataFrame:
    """Build an audit trail with one row per changed field occurrence. Deletes are treated as having no fields."""
    pairs = F.coalesce(
        F.when(~F.col("source_deleted"), F.col("field_pairs")), F.array()
    )
    images = feed.select(
        *RECORD_ID_COLUMNS, *CHANGE_ORDER, "modify_id", pairs.alias("pairs")
    )
    old, new = F.col("previous.pairs"), F.col("pairs")

    def zip_old_new(names: Column) -> Column:
        zipped = F.arrays_zip(
            names, values_by_name(old, names), values_by_name(new, names)
        )
        return zipped.cast(
            "array<struct<field_name: string, old: array<string>, new: array<string>>>"
        )

    fields = F.filter(
        let(field_names(F.concat(old, new)), zip_old_new),
        lambda field: field["old"] != field["new"],
    )
    return (
        with_previous_row(images, ["pairs"], CHANGE_ORDER, RECORD_ID_COLUMNS)
        .filter(old != new)
        .select("change_id", *RECORD_ID_COLUMNS, "modify_id", F.inline(fields))
        .select("*", F.posexplode(F.arrays_zip("old", "new")).alias("index", "values"))
        .filter(~F.equal_null("values.old", "values.new"))
        .select(
            "change_id",
            "field_name",
            (F.col("index") + 1).alias("occurrence"),
            *RECORD_ID_COLUMNS,
            F.col("values.old").alias("old_value"),
            F.col("values.new").alias("new_value"),
            "modify_id",
        )
    )


def audit_feed(feed: DataFrame) -> DataFrame:
    """Count rows, changes and records per file, along with late, tied and missing changes."""
    mod_count = F.col("modification_count")
    changes = feed.groupBy(*RECORD_ID_COLUMNS, *CHANGE_ORDER, "source_deleted").agg(
        F.count("*").alias("deliveries")
    )
    changes = with_preceding_max(
        changes,
        "modification_count",
        ["change_id"],
        RECORD_ID_COLUMNS,
        "highest_before",
    )
    per_mod_count = changes.groupBy(*RECORD_ID_COLUMNS, mod_count).agg(
        F.sum("deliveries").alias("rows"),
        F.count("*").alias("changes"),
        F.count_if(F.col("highest_before") > mod_count).alias("late"),
        F.max_by("source_deleted", "change_id").alias("deleted"),
    )
    per_record = per_mod_count.groupBy(RECORD_ID_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in ("rows", "changes", "late")],
        F.max_by("deleted", mod_count).alias("deleted"),
        F.count("*").alias("counts"),
        (F.max(mod_count).cast("bigint") - F.min(mod_count) + 1).alias("span"),
    )
    return per_record.groupBy("file_source").agg(
        F.sum("rows").alias("row_count"),
        F.sum("changes").alias("change_count"),
        F.count("*").alias("record_count"),
        F.count_if("deleted").alias("deleted_records"),
        F.sum("late").alias("late_changes"),
        F.sum(F.col("changes") - F.col("counts")).alias("tied_changes"),
        F.sum(F.col("span") - F.col("counts")).alias("lost_changes"),
    )
