"""Individual steps of the dictionary jobs, for debugging published output.

Steps that do not require a store cover all versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions.keys import ROW_KEY
from recordferry.functions.names import or_default
from recordferry.functions.type_maps import stage_contract_type
from recordferry.operators.frames import union_all
from recordferry.plans.dictionary import entities, lookups, publishing, vocabulary
from recordferry.plans.dictionary.entities import Release
from recordferry.plans.dictionary.model import FIELD_KEY, TABLE
from recordferry.plans.dictionary.queries import (
    dictionary_rows,
    create_published_model,
    create_published_store,
)
from recordferry.plans.dictionary.stage_contract import (
    source_stage_columns,
    stage_items,
)
from recordferry.plans.dictionary.vocabulary import (
    COLUMN,
    DEFAULT_VERSION,
    LEGACY_SOURCE,
)
from recordferry.sources.inputs import InputFolder, read_table

VERSIONED_COLUMN_KEY = ["version_number", *COLUMN]


def _all_versions(spark: SparkSession, data_dir: str) -> Release:
    return Release(InputFolder(spark, data_dir), version=None)


def version_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current snapshot of the legacy environment."""
    return vocabulary.current_snapshot(dictionary_rows(spark, data_dir), LEGACY_SOURCE)


def exclude_system_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns retained by each consumer profile."""
    df = dictionary_rows(spark, data_dir)
    return union_all(
        vocabulary.without_system_columns(df, profile).select(
            F.lit(profile).alias("profile"), *VERSIONED_COLUMN_KEY
        )
        for profile in vocabulary.PROFILES
    )


def rule_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the conversion function for each column."""
    df = lookups.with_function_name(
        dictionary_rows(spark, data_dir),
        read_table(spark, data_dir, "conversion_rules"),
    )
    return df.select(*VERSIONED_COLUMN_KEY, "translation_rule", "function_name")


def type_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's declared SQL type and its runtime type after overrides."""
    df = lookups.with_program_type(
        dictionary_rows(spark, data_dir), read_table(spark, data_dir, "type_overrides")
    )
    return df.select(*VERSIONED_COLUMN_KEY, "sql_type", "java_data_type")


def history_counterpart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each column's history table, if any."""
    df = dictionary_rows(spark, data_dir)
    return lookups.with_history_table(df, among=df).select(
        *VERSIONED_COLUMN_KEY, "history_table_name"
    )


def reoccur_exists_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the record type of each non-repeating column has a repeating group."""
    df = lookups.with_repeating_flag(dictionary_rows(spark, data_dir))
    return df.select(*VERSIONED_COLUMN_KEY, "record_type", "dw_rectype_reoccur")


def partition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flags that each legacy column inherits from its record type and file."""
    df = lookups.with_group_flags(_all_versions(spark, data_dir).rows(LEGACY_SOURCE))
    return df.select(
        *VERSIONED_COLUMN_KEY,
        "rectype_reoccur_yn",
        "is_memory_optimized",
        "stage_reoccur_yn",
    )


def rectype_column_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record type columns registered for each non-history file."""
    stage_tables = read_table(spark, data_dir, "stage_tables")
    return lookups.registered_rectype_columns(
        dictionary_rows(spark, data_dir), stage_tables
    )


def history_rectype_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each history file has a record type column."""
    df = dictionary_rows(spark, data_dir)
    return lookups.history_rectype_columns(df, df)


def union_current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the source candidates of non-history and history files."""
    df = dictionary_rows(spark, data_dir)
    return lookups.rectype_columns(df, df, read_table(spark, data_dir, "stage_tables"))


def composite_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys under which each warehouse column is published."""
    release = _all_versions(spark, data_dir)
    return release.rows(LEGACY_SOURCE).select(
        *VERSIONED_COLUMN_KEY, *entities.warehouse_keys(release)
    )


def null_blank_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's record type, record type value and tag, with defaults for missing values."""
    return dictionary_rows(spark, data_dir).select(
        *VERSIONED_COLUMN_KEY,
        or_default(F.col("record_type"), vocabulary.NO_RECTYPE).alias("record_type"),
        or_default(F.col("record_type_translated"), vocabulary.NO_RECTYPE_VALUE).alias(
            "rectype_value"
        ),
        vocabulary.record_type_tag(F.col("record_type")).alias("tag"),
    )


def stage_table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consolidated stage table name for each stage column."""
    candidates = entities.single_table_candidates(_all_versions(spark, data_dir))
    return candidates.select(
        ROW_KEY, "stage_table_name", "stage_column_name", "stage_easy_data_type"
    )


def group_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stage candidates."""
    return entities.stage_candidates(_all_versions(spark, data_dir))


def batch_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage candidate's position within its version and its write batch."""
    numbered = entities.with_write_position(
        entities.stage_candidates(_all_versions(spark, data_dir))
    )
    return numbered.select("version_number", ROW_KEY, "position", "sequence_number")


def map_stage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stage column to its contract type."""
    typed = dictionary_rows(spark, data_dir).withColumn(
        "type", stage_contract_type(F.col("legacy_easy_data_type"))
    )
    return typed.select(*VERSIONED_COLUMN_KEY, "legacy_easy_data_type", "type.*")


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest version number in the dictionary."""
    return dictionary_rows(spark, data_dir).agg(
        F.max("version_number").alias("highest_version")
    )


def distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions in the row keys of the stored stage entities."""
    return publishing.stored_versions(
        create_published_store(spark, data_dir, None, "stage_entities")
    )


def active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored active sources, excluding history files."""
    store = create_published_store(spark, data_dir, DEFAULT_VERSION, "sources")
    return publishing.active_sources(store, DEFAULT_VERSION, with_history_files=False)


def classify_base_reoccur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source's stage columns into a base group and a repeating group."""
    store = create_published_store(
        spark, data_dir, DEFAULT_VERSION, "sources", "stage_entities"
    )
    return stage_items(source_stage_columns(store, DEFAULT_VERSION))


def table_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base table's first row key and the table metadata from that row."""
    return create_published_model(spark, data_dir).base_tables()


def table_feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each base table has a child table and whether its file has a tag or record type field."""
    tables = create_published_model(spark, data_dir).tables()
    return tables.select(
        *TABLE, "has_reoccurs", "has_tag_column", "has_rectype_as_field"
    )


def first_wins_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's type and size, taken from its first definition."""
    return (
        create_published_model(spark, data_dir)
        .fields()
        .select(*FIELD_KEY, "data_type", "column_length", "decimal_places")
    )


def any_flag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each field is repeating in any of its definitions."""
    return create_published_model(spark, data_dir).fields().select(*FIELD_KEY, "occurs")
