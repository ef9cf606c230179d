"""Data dictionary constants and filters that separate data columns from system columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions.names import HISTORY_DATE_COLUMNS

DEFAULT_ENVIRONMENT = "PROD"
DEFAULT_VERSION = 242
# Source environment of the legacy record files, and the schema containing their stage tables.
LEGACY_SOURCE = "LEGACY"
STAGE_SCHEMA = "Legacy"

# Placeholders for a missing record type, and the default record type column name.
NO_RECTYPE = "No Rectype"
NO_RECTYPE_VALUE = "No Rectype Value"
BLANK_RECTYPE = "Blank Rectype"
RECTYPE_COLUMN = "RECTYPE"

RECORD_KEY = "RECORD_KEY"
# Metadata columns added by the load process.
SYSTEM_COLUMNS = (
    "Create_TS",
    "Modify_ID",
    "Modify_TS",
    "OCCNO",
    "RowID",
    "PartitionKey",
    "SOURCEDELETED",
    "DTS_DTTMSP",
    "HASH",
    "Distributed_KEY",
    "Modification_Count",
)
# System columns that exist only in the warehouse.
UNSTAGED_COLUMNS = ("Modification_Count", "Distributed_KEY")

# Composite key of a warehouse column within a version.
COLUMN = ["file_source", "table_name", "column_name"]


def record_type_tag(record_type: Column) -> Column:
    """Normalize a record type to a tag, mapping nulls and placeholders to the empty string."""
    return F.when(~record_type.isin(BLANK_RECTYPE, NO_RECTYPE), record_type).otherwise(
        ""
    )


def is_data_column(name: Column) -> Column:
    """Return whether the named column is neither a system column nor a record key; null for a null name."""
    return ~name.isin(*SYSTEM_COLUMNS) & ~name.endswith(RECORD_KEY)


def is_stage_data_column(name: Column) -> Column:
    """Like ``is_data_column``, but also exclude the system date columns of history tables."""
    return is_data_column(name) & ~name.isin(*HISTORY_DATE_COLUMNS)


def _is_staged() -> Column:
    return ~F.col("legacy_column_name").isin(*UNSTAGED_COLUMNS)


def _is_modelled() -> Column:
    return ~F.col("is_history_table").eqNullSafe("Y") & ~F.col("column_name").isin(
        *SYSTEM_COLUMNS
    )


# Row filter for each consumer of the dictionary. A null name fails every name predicate.
PROFILES = {
    "stage": lambda: _is_staged() & F.col("legacy_table_name").isNotNull(),
    "single_table": lambda: _is_staged()
    & ~F.col("legacy_column_name").like(f"%{RECORD_KEY}"),
    "record_model": _is_modelled,
    "stage_contract": lambda: is_stage_data_column(F.col("legacy_column_name"))
    & F.col("legacy_table_name").isNotNull(),
}


def without_system_columns(df: DataFrame, profile: str) -> DataFrame:
    """Filter out the dictionary rows that the given ``PROFILES`` entry treats as system columns."""
    return df.filter(PROFILES[profile]())


def snapshot(
    dictionary: DataFrame, version: int | None, source_environment: str | None = None
) -> DataFrame:
    """Filter the dictionary by version and source environment, skipping either filter if it is None."""
    df = (
        dictionary
        if version is None
        else dictionary.filter(F.col("version_number") == version)
    )
    return (
        df
        if source_environment is None
        else df.filter(F.col("source_environment") == source_environment)
    )


def current_snapshot(
    dictionary: DataFrame, source_environment: str | None = None
) -> DataFrame:
    """Return the rows flagged as current."""
    return snapshot(dictionary.filter("is_current"), None, source_environment)
