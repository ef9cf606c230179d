"""Entry points that run the record jobs on a directory of input tables with default settings."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions.conversions import (
    STANDARD_CONVERSIONS,
    Conversions,
    PythonConversion,
)
from recordferry.functions.names import routing_tag
from recordferry.functions.typed_values import ColumnType
from recordferry.plans.dictionary.queries import create_published_model
from recordferry.plans.dictionary.vocabulary import DEFAULT_VERSION
from recordferry.plans.records import feed, mapping, profiling, record_types
from recordferry.plans.records.feed import AUDIT_COLUMNS, RECORD_ID_COLUMNS
from recordferry.plans.records.layouts import (
    destinations,
    layout_columns,
    layout_tables,
)
from recordferry.plans.records.mapping import FieldEdit
from recordferry.sources.datasets import Dataset
from recordferry.sources.inputs import read_table
from recordferry.sources.keyed import KeyedStore
from recordferry.sources.messages import parse_messages
from recordferry.workspace import scratch_path

WAYBILL_HEADER = ()
HOLD_AS_MIXED_CARGO = (
    FieldEdit("HOLD_FLG", "Y"),
    FieldEdit("CARGO_CD", "MIX", occurrence=3),
)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_records")


def _read_live_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.live_records(_read_feed(spark, data_dir))


def _read_colocated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.colocated_records(_read_feed(spark, data_dir))


def _read_layouts(
    spark: SparkSession, data_dir: str, version: int = DEFAULT_VERSION
) -> DataFrame:
    return layout_columns(read_table(spark, data_dir, "data_dictionary"), version)


def unpack_zoned(text: str) -> str:
    """Move a number's trailing minus sign to the front. This is an example of a user-defined conversion."""
    if not re.search("[0-9]", text):
        raise ValueError(f"{text!r} is not a zoned number")
    return f"-{text[:-1]}" if text.endswith("-") else text


def record_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base tables each record is routed to, or the reason it cannot be routed."""
    base_tables = (
        destinations(layout_tables(_read_layouts(spark, data_dir)))
        .filter("NOT is_child")
        .drop("columns")
    )
    tag = routing_tag(F.col("tag"), F.col("is_history")).alias("routing_tag")
    return mapping.route_records(
        _read_colocated_records(spark, data_dir), base_tables
    ).select(*RECORD_ID_COLUMNS, "table_name", "status", tag, *AUDIT_COLUMNS)


def record_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's repeating fields into child rows."""
    return mapping.child_rows(
        _read_colocated_records(spark, data_dir), _read_layouts(spark, data_dir)
    )


def occurrence_get_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the second occurrence of every repeating field and set the fourth to ``VOID``."""
    records = _read_colocated_records(spark, data_dir)
    layouts = _read_layouts(spark, data_dir)
    return mapping.edit_occurrences(
        records, layouts, read_at=2, write_at=4, value="VOID"
    )


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that map to no column and suggest the closest declared names."""
    return profiling.undeclared_fields(
        _read_live_records(spark, data_dir), _read_layouts(spark, data_dir)
    )


def record_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every field."""
    return profiling.field_profile(_read_live_records(spark, data_dir))


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's data type from its values."""
    return profiling.inferred_types(_read_live_records(spark, data_dir))


def approx_field_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and value lengths per field over the whole feed using sketches."""
    return profiling.field_statistics(_read_feed(spark, data_dir))


def infer_record_types(
    spark: SparkSession, data_dir: str, learn_before: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Predict the type of recent records and of those with a missing or unknown type."""
    records = _read_live_records(spark, data_dir)
    layouts = _read_layouts(spark, data_dir)
    return record_types.infer_tags(
        records, layouts, learn_before, Dataset.scratch(spark, "predictions")
    )


def record_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a records table and summarize the live records."""
    store = KeyedStore.scratch(spark)
    feed.merge_changes(_read_feed(spark, data_dir), store)
    pair_count = F.coalesce(F.array_size("field_pairs"), F.lit(0)).alias("pair_count")
    change_columns = ["change_id", "record_type", "modification_count", "modify_ts"]
    return feed.stored_records(store).select(
        *RECORD_ID_COLUMNS, *change_columns, pair_count, "change_count"
    )


def record_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes with their old value, new value and author."""
    return feed.field_changes(_read_feed(spark, data_dir))


def record_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the delivery reliability of each file's change feed."""
    return feed.audit_feed(_read_feed(spark, data_dir))


def record_set_fields(
    spark: SparkSession,
    data_dir: str,
    edits: Sequence[FieldEdit] = HOLD_AS_MIXED_CARGO,
    version: int = DEFAULT_VERSION,
) -> DataFrame:
    """Apply field edits to all records and write the full records."""
    edited = mapping.set_fields(
        _read_colocated_records(spark, data_dir),
        _read_layouts(spark, data_dir, version),
        edits,
    )
    stored = Dataset.scratch(spark, "records").replace(edited)
    return stored.select(
        *RECORD_ID_COLUMNS, "record_type", *AUDIT_COLUMNS, "field_pairs", "is_changed"
    )


def stage_message_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate queued messages and parse them into changes, returning the error and body for invalid ones."""
    return parse_messages(read_table(spark, data_dir, "stage_messages").distinct())
