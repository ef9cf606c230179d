"""Helpers for user-supplied columns with arbitrary names and types."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Prefix ``candidate`` with underscores until it differs from all existing names, ignoring case."""
    existing_names = {name.lower() for name in existing_names}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to sorted entries and variants to JSON, so Spark can sort, group and hash the value."""
    if not re.search("map<|variant", data_type.simpleString()):
        return value
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.sort_array(to_comparable(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return F.to_json(value)


def comparable_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Apply ``to_comparable`` to each of the named columns."""
    return [to_comparable(named(name), df.schema[name].dataType) for name in names]


def row_hash(df: DataFrame) -> Column:
    """Hash all columns together with their null flags, since Spark's built-in hash skips nulls."""
    values = comparable_columns(df, df.columns)
    return F.xxhash64(*values, *[value.isNull() for value in values])
