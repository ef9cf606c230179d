"""Expressions for string defaults, identifier formatting and derived table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHILD_SUFFIX = "_REOCCUR"
HISTORY_SUFFIX = "_HIST"
ESCAPE_SUFFIX = "_R"

# Column names that are reserved words in the warehouse.
RESERVED_NAMES = ("DATE", "TIME")
# Metadata date columns in history tables. These names are already PascalCase.
HISTORY_DATE_COLUMNS = ("HistoryAsOfDate", "PurgeAfterDate")


def or_default(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return F.when(text != "", text).otherwise(default)


def _drop_first_char(text: Column) -> Column:
    return F.substr(text, F.lit(2))


def upper_first(text: Column) -> Column:
    """Uppercase the first character of ``text``."""
    return F.concat(F.upper(F.substring(text, 1, 1)), _drop_first_char(text))


def lower_first(text: Column) -> Column:
    """Lowercase the first character of ``text``, converting PascalCase to camelCase."""
    return F.concat(F.lower(F.substring(text, 1, 1)), _drop_first_char(text))


def capitalized(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, including characters after a space."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(_drop_first_char(text)))


def pascal_case(name: Column) -> Column:
    """Convert a name to PascalCase, e.g. ``SHIP_TO_ZIP`` to ``ShipToZip``."""
    pascal_name = F.array_join(
        F.transform(F.split(F.lower(name), "_"), upper_first), ""
    )
    return F.when(name.isin(*HISTORY_DATE_COLUMNS), name).otherwise(pascal_name)


def escape_reserved(name: Column) -> Column:
    """Escape the reserved words ``DATE`` and ``TIME`` as ``DATE_R`` and ``TIME_R``."""
    return F.when(
        name.isin(*RESERVED_NAMES), add_suffix(name, ESCAPE_SUFFIX)
    ).otherwise(name)


def accessor_name(column_name: Column, pascal_name: Column) -> Column:
    """Return a column's accessor name: its PascalCase name without the reserved-word escape suffix."""
    unescaped = F.left(pascal_name, F.length(pascal_name) - 1)
    return F.when(column_name.endswith(ESCAPE_SUFFIX), unescaped).otherwise(pascal_name)


def add_suffix(name: Column, suffix: str) -> Column:
    """Append a literal suffix to ``name``."""
    return F.concat(name, F.lit(suffix))


def history_twin(table_name: Column) -> Column:
    """Return the history table name: ``T_HIST`` for ``T``, and ``T_HIST_REOCCUR`` for ``T_REOCCUR``."""
    base_name = F.left(table_name, F.length(table_name) - len(CHILD_SUFFIX))
    return F.when(
        table_name.endswith(CHILD_SUFFIX),
        add_suffix(base_name, HISTORY_SUFFIX + CHILD_SUFFIX),
    ).otherwise(add_suffix(table_name, HISTORY_SUFFIX))


def routing_tag(tag: Column, is_history: Column) -> Column:
    """Return a record's routing tag: ``tag``, or ``tag.HIST`` for history records (``HIST`` if the tag is empty)."""
    return (
        F.when(~is_history, tag)
        .when(tag == "", "HIST")
        .otherwise(add_suffix(tag, ".HIST"))
    )


def merged_stage_table_name(stage_table: Column, record_type: Column) -> Column:
    """Return the name of the staging table that combines a record type's base and repeating columns."""
    base_name = F.replace(
        F.coalesce(stage_table, F.lit("")), F.lit(CHILD_SUFFIX), F.lit("")
    )
    return F.concat(base_name, F.lit("_"), record_type)


def version_in_file_name(path: Column) -> Column:
    """Parse the digits in a path's file name as a version number. Return null if there are none or on overflow."""
    return F.regexp_replace(F.substring_index(path, "/", -1), "[^0-9]", "").try_cast(
        "int"
    )


def strip_history_suffix(source_name: Column) -> Column:
    """Strip a trailing ``_HIST`` from a source name to get its base file name. Other names are unchanged."""
    return F.regexp_replace(source_name, rf"{HISTORY_SUFFIX}\z", "")
