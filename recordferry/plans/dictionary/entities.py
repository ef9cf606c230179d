"""Build the keyed entities that describe a dictionary version.

Row keys have a coarser grain than dictionary rows, so several *candidates* can share one key. Each table
is deduplicated by a deterministic rule, so the published output never depends on input order.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from recordferry.functions.keys import (
    KEYS,
    ROW_KEY,
    composite_key,
    entity_keys,
    zero_padded,
)
from recordferry.functions.names import merged_stage_table_name, or_default
from recordferry.operators.dedupe import greatest_per_key
from recordferry.operators.frames import is_broadcastable, union_all
from recordferry.operators.ordering import number_rows
from recordferry.operators.skew import SPLIT_COLUMN, colocate, get_split_columns
from recordferry.plans.dictionary import lookups
from recordferry.plans.dictionary.vocabulary import (
    DEFAULT_ENVIRONMENT,
    DEFAULT_VERSION,
    LEGACY_SOURCE,
    NO_RECTYPE,
    NO_RECTYPE_VALUE,
    STAGE_SCHEMA,
    current_snapshot,
    snapshot,
    without_system_columns,
)
from recordferry.sources.batches import BATCH_SIZE
from recordferry.sources.inputs import Tables
from recordferry.workspace import save


@dataclass(frozen=True)
class Release:
    """One version of the dictionary in ``tables`` (all versions if None) to publish to an environment."""

    tables: Tables
    version: int | None = DEFAULT_VERSION
    environment: str = DEFAULT_ENVIRONMENT
    saved_rows: DataFrame | None = None

    def rows(self, source_environment: str | None = None) -> DataFrame:
        """Return the release's dictionary rows."""
        df = (
            self.tables["data_dictionary"]
            if self.saved_rows is None
            else self.saved_rows
        )
        return snapshot(df, self.version, source_environment)

    def distinct_rows(self, source_environment: str | None = None) -> DataFrame:
        """Return ``rows`` with duplicates removed."""
        df = self.rows(source_environment)
        return df.distinct() if self.saved_rows is None else df

    def prepared(self) -> tuple[Release, int]:
        """Materialize the distinct rows unless rereading is cheaper; return the release and its input row count."""
        if is_broadcastable(self.rows()):
            return self, self.rows().count()
        # Colocate each file's rows so that later steps can pre-aggregate them before shuffling.
        # Colocating counts the rows first, so run it on a materialized copy: the source may be costly to read.
        observation = Observation()
        df = colocate(save(self.rows()), lookups.FILE_VERSION_KEY, self.rows().columns)
        row_counts = (
            df.groupBy(df.columns)
            .count()
            .observe(observation, F.sum("count").alias("rows"))
        )
        sorted_rows = row_counts.sortWithinPartitions(
            *get_split_columns(df), "table_name", "sequence_number"
        )
        return (
            replace(self, saved_rows=save(sorted_rows.drop("count", SPLIT_COLUMN))),
            observation.get["rows"] or 0,
        )

    def keys(self, *parts: Column | str) -> list[Column]:
        """Build entity keys whose row key combines the version, the file and ``parts``."""
        return entity_keys(
            F.lit(self.environment),
            composite_key("version_number", "file_source", *parts),
        )


def warehouse_keys(release: Release) -> list[Column]:
    """Build the entity keys of a warehouse column, which sort by table and sequence number."""
    return release.keys("table_name", zero_padded(F.col("sequence_number")))


def source_candidates(release: Release) -> DataFrame:
    """Return each source file paired with each of its possible record type discriminator columns."""
    rectypes = lookups.rectype_columns(
        release.rows(),
        release.tables["data_dictionary"],
        release.tables["stage_tables"],
    )
    keys = entity_keys(
        composite_key(F.lit(release.environment), "version_number"),
        F.col("file_source"),
    )
    return rectypes.select(*keys, "rectype", F.lit(1).alias("is_active"))


def sources(release: Release) -> DataFrame:
    """Return one active entity per source file, preferring candidates that have a record type column."""
    candidates = source_candidates(release).withColumn(
        "_is_real", F.col("rectype") != NO_RECTYPE
    )
    return greatest_per_key(candidates, KEYS, ["_is_real", "rectype"]).drop("_is_real")


def preview_sources(
    tables: Tables, ordinary: int, history: int, environment: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Return the first source candidates of the current snapshot, with a separate row limit for each ``branch``."""
    dictionary = tables["data_dictionary"]
    current_rows = current_snapshot(dictionary).withColumn("version_number", F.lit(0))
    rectypes = lookups.rectype_columns(current_rows, dictionary, tables["stage_tables"])
    preview = union_all(
        rectypes.filter(F.col("branch") == branch)
        .orderBy("file_source", "rectype")
        .limit(row_limit)
        for branch, row_limit in (("N", ordinary), ("Y", history))
    )
    keys = entity_keys(F.lit(environment), F.col("file_source"))
    return preview.select("branch", *keys, "rectype", F.lit(1).alias("is_active"))


def stage_candidates(release: Release) -> DataFrame:
    """Return the distinct stage columns, each with its ``version_number``."""
    columns = without_system_columns(release.rows(), "stage").select(
        *release.keys("legacy_table_name", "legacy_column_name"),
        F.lit(STAGE_SCHEMA).alias("schema_name"),
        F.col("legacy_table_name").alias("stage_table_name"),
        F.col("legacy_column_name").alias("stage_column_name"),
        F.upper("legacy_easy_data_type").alias("stage_easy_data_type"),
        "is_base64",
        F.col("is_history_table").alias("is_history"),
        "mfd_schema_name",
        "version_number",
    )
    return columns.distinct()


def with_write_position(candidates: DataFrame) -> DataFrame:
    """Add each stage candidate's ``position`` in its version and its offset in its write batch (as a string)."""
    sort_columns = ["stage_table_name", "stage_column_name", ROW_KEY]
    sort_columns += [
        "stage_easy_data_type",
        "is_base64",
        "is_history",
        "mfd_schema_name",
    ]
    numbered = number_rows(candidates, sort_columns, within=["version_number"])
    return numbered.withColumn(
        "sequence_number", ((F.col("position") - 1) % BATCH_SIZE).cast("string")
    )


def stage_entities(release: Release) -> DataFrame:
    """Return one entity per stage column, resolving duplicate keys by last-write-wins."""
    numbered = with_write_position(stage_candidates(release))
    return greatest_per_key(numbered, KEYS, ["position"]).drop(
        "position", "version_number"
    )


def single_table_candidates(release: Release) -> DataFrame:
    """Return stage columns with each file's base and repeating tables merged into one table per record type."""
    record_type = or_default(F.col("record_type_translated"), "NULL")
    table_name = merged_stage_table_name(F.col("legacy_table_name"), record_type)
    return without_system_columns(release.rows(), "single_table").select(
        *release.keys(table_name, "legacy_column_name"),
        "file_source",
        F.lit(STAGE_SCHEMA).alias("schema_name"),
        record_type.alias("record_type"),
        table_name.alias("stage_table_name"),
        F.col("legacy_column_name").alias("stage_column_name"),
        F.upper("legacy_easy_data_type").alias("stage_easy_data_type"),
        "sequence_number",
        "is_base64",
    )


def single_table_entities(release: Release) -> DataFrame:
    """Deduplicate the single-table candidates by key, keeping the one that sorts last."""
    return greatest_per_key(single_table_candidates(release), KEYS)


def warehouse_columns(release: Release, gathered: bool = False) -> DataFrame:
    """Enrich the distinct legacy dictionary rows with their group flags, conversion function and program type.

    If ``gathered`` is set, rows are colocated by file and version, so later per-file lookups avoid a shuffle.
    """
    legacy_rows = release.distinct_rows(LEGACY_SOURCE)
    df = (
        colocate(legacy_rows, lookups.FILE_VERSION_KEY, legacy_rows.columns)
        if gathered
        else legacy_rows
    )
    df = lookups.with_function_name(
        lookups.with_group_flags(df, legacy_rows),
        release.tables["conversion_rules"],
        legacy_rows,
    )
    return lookups.with_program_type(df, release.tables["type_overrides"], legacy_rows)


def warehouse_properties(release: Release) -> list[Column | str]:
    """Return a warehouse entity's keys and properties, to select from a warehouse column with its history table."""
    return [
        *warehouse_keys(release),
        "file_source",
        or_default(F.col("record_type"), NO_RECTYPE).alias("record_type"),
        "table_name",
        "column_name",
        F.upper("mfd_easy_data_type").alias("dw_easy_data_type"),
        F.col("function_name").alias("translation_rule"),
        F.col("legacy_table_name").alias("stage_table_name"),
        "rectype_reoccur_yn",
        "stage_reoccur_yn",
        F.col("legacy_column_name").alias("stage_column_name"),
        "sequence_number",
        "is_memory_optimized",
        F.col("mfd_schema_name").alias("dw_schema_name"),
        "has_history_group",
        "is_history_table",
        "history_table_name",
        F.upper("sql_type").alias("sql_type"),
        "column_length",
        "decimal_places",
        "occurrence_flag",
        "java_data_type",
    ]


def warehouse_entities(release: Release) -> DataFrame:
    """Build the stage-to-warehouse column mapping, keeping the candidate that sorts last for each key.

    Only a row's maximum history table name and program type can be selected, so the others are never joined.
    """
    columns = warehouse_columns(release, gathered=release.saved_rows is not None)
    candidates = lookups.with_history_table(
        columns, release.rows(), release.distinct_rows(LEGACY_SOURCE)
    )
    return greatest_per_key(candidates.select(warehouse_properties(release)), KEYS)


def warehouse_source_candidates(release: Release) -> DataFrame:
    """Return each file and record type value paired with its candidate target tables."""
    rectype_value = or_default(F.col("record_type_translated"), NO_RECTYPE_VALUE)
    return lookups.with_repeating_flag(release.rows()).select(
        *release.keys(rectype_value),
        "record_type",
        rectype_value.alias("rectype_value"),
        F.col("mfd_schema_name").alias("dw_schema_name"),
        "dw_rectype_reoccur",
        "table_name",
        "is_history_table",
    )


def warehouse_sources(release: Release) -> DataFrame:
    """Deduplicate the warehouse source candidates by key, keeping the one that sorts last."""
    return greatest_per_key(warehouse_source_candidates(release), KEYS)


def rule_entities(rules: DataFrame, environment: str) -> DataFrame:
    """Return all conversion rules, including inactive ones, keyed by rule code."""
    keys = entity_keys(F.lit(environment), F.col("conversion_rule"))
    return rules.select(
        *keys, "function_name", "rule_description", F.col("is_active").cast("int")
    )
