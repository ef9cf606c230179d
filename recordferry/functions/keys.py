"""Expressions for the partition key and row key, the two strings that identify an entity in a keyed table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTITION_KEY = "partition_key"
ROW_KEY = "row_key"
KEYS = [PARTITION_KEY, ROW_KEY]

SEPARATOR = "-"
# The character that sorts right after the separator, used as the exclusive upper bound of a prefix range.
RANGE_END = "."


def entity_keys(partition_key: Column, row_key: Column) -> list[Column]:
    """Cast both keys to strings and alias them to their standard column names."""
    return [
        partition_key.cast("string").alias(PARTITION_KEY),
        row_key.cast("string").alias(ROW_KEY),
    ]


def composite_key(*parts: Column | str) -> Column:
    """Concatenate columns into a sortable key. Null parts become empty strings and keep their separators."""
    columns = [F.col(part) if isinstance(part, str) else part for part in parts]
    return F.concat_ws(
        SEPARATOR, *[F.coalesce(column.cast("string"), F.lit("")) for column in columns]
    )


def zero_padded(number: Column, digits: int = 3) -> Column:
    """Zero-pad ``number`` to at least ``digits`` digits. Longer numbers are not truncated."""
    text = F.abs(number.cast("bigint")).cast("string")
    padded = F.lpad(text, F.greatest(F.length(text), F.lit(digits)), "0")
    return F.concat(F.when(number < 0, "-").otherwise(""), padded)


def key_version(row_key: Column) -> Column:
    """Parse a row key's dictionary version prefix as an integer."""
    return F.substring_index(row_key, SEPARATOR, 1).try_cast("int")


def in_prefix_range(row_key: Column, prefix: str) -> Column:
    """Check whether a key is in a prefix range: ``1-AB`` matches ``1-AB-X`` but not ``1-ABC-X`` or ``1-AB_HIST-X``."""
    return (row_key >= prefix) & (row_key < prefix + RANGE_END)


def covering_prefixes(row_key: Column) -> Column:
    """Return every prefix whose range contains the key. Joining on these turns a range join into an equi-join."""
    segments = F.split(row_key, r"(?=[\x00-\x2D])")
    return F.transform(
        segments, lambda _, index: F.array_join(F.slice(segments, 1, index + 1), "")
    )
