"""Apply a schema contract (a table with one row per attribute) to data."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import starmap
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, TimestampNTZType, TimestampType

from recordferry.functions.columns import comparable_columns, named, unique_column_name
from recordferry.functions.typed_values import ColumnType, canonical_text, is_invalid
from recordferry.operators.ordering import number_rows
from recordferry.sources.sequences import SequenceSpec, Sequences

CONTRACT_SCHEMA = """
    item string, ordinal int, attribute string, data_type string, length int, precision int, scale int,
    default_value string, required boolean, key_position int, identity_seed bigint, identity_step bigint,
    parent_item string, parent_attribute string, sort_position int
"""

# Integer types by length in bytes. One-byte integers are unsigned, so they need a smallint.
INTEGER_TYPES = {1: "smallint", 2: "smallint", 4: "int", 8: "bigint"}
# Contract types with no data dictionary equivalent.
OPAQUE_TYPES = {
    "boolean": "boolean",
    "bit": "boolean",
    "binary": "binary",
    "image": "binary",
    "geography": "binary",
    "hierarchyid": "binary",
}
# Catalog types that contracts pass through. Case matters, because "Float" is the contract's label for money.
FLOATING_TYPES = ("FLOAT", "REAL")
GUID_PATTERN = r"(?i)\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
FLOAT_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
RUN_TIME_DEFAULTS = ("GETDATE()", "SYSDATETIME()")
SEQUENCE_DEFAULT_PATTERN = (
    r'NEXT VALUE FOR(.*?\.)??\s*(?P<name>\[[^]]*\]|"[^"]*"|[^.]*)'
)


def _format_for_cast(value: Column, source_type: DataType, target_type: str) -> Column:
    """Format a value as a string for casting, removing source type artifacts: an exponent, ``.0`` or ``00:00:00``."""
    text = value.cast("string")
    if isinstance(source_type, FractionalType) and target_type not in (
        "string",
        "double",
    ):
        decimal_value = text.try_cast("decimal(38,18)")
        return F.regexp_replace(
            F.when(decimal_value == value, decimal_value.try_cast("string")).otherwise(
                text
            ),
            r"\.0+\z",
            "",
        )
    if (
        isinstance(source_type, TimestampType | TimestampNTZType)
        and target_type == "date"
    ):
        return F.regexp_replace(text, r" 00:00:00\z", "")
    return text


class Attribute(NamedTuple):
    """A column definition in a contract. The trailing fields don't apply to catalog and stage contracts.

    An empty ``data_type`` leaves values unchanged. An attribute with a ``parent_item`` is a foreign key to that
    item's ``parent_attribute``. A parent's children are ordered by ``sort_position``, falling back to their key.
    """

    item: str
    ordinal: int
    attribute: str
    data_type: str
    length: int | None = None
    precision: int | None = None
    scale: int | None = None
    default_value: str | None = None
    required: bool = False
    key_position: int | None = None
    identity_seed: int | None = None
    identity_step: int | None = None
    parent_item: str | None = None
    parent_attribute: str | None = None
    sort_position: int | None = None

    def column_type(self) -> ColumnType:
        """Return the data dictionary type used to validate the attribute's string values."""
        type_name = self.data_type.lower()
        if type_name == "integer":
            return ColumnType(INTEGER_TYPES.get(self.length, "int"))
        if type_name in ("numeric", "float"):
            return ColumnType("decimal", self.precision, self.scale)
        return ColumnType("datetime2" if type_name == "datetime" else type_name)

    def spark_type(self) -> str:
        """Return the attribute's Spark type."""
        if self.data_type in FLOATING_TYPES:
            return "double"
        return (
            OPAQUE_TYPES.get(self.data_type.lower()) or self.column_type().spark_type()
        )

    def typed(self, value: Column, source_type: DataType) -> Column:
        """Cast a value to the attribute's type without rounding, returning null if it is blank or invalid."""
        if not self.data_type:
            return value
        target_type = self.spark_type()
        type_name = self.data_type.lower()
        text = _format_for_cast(value, source_type, target_type)
        if target_type == source_type.simpleString() and type_name != "time":
            cast_value = value
        elif target_type == "double":
            cast_value = F.when(
                F.trim(text).rlike(FLOAT_PATTERN), text.try_cast(target_type)
            )
        elif target_type in OPAQUE_TYPES.values():
            cast_value = text.try_cast(target_type)
        else:
            cast_value = canonical_text(text, self.column_type().spec()).try_cast(
                target_type
            )
        if type_name == "guid":
            return F.when(F.trim(cast_value).rlike(GUID_PATTERN), F.trim(cast_value))
        return (
            F.when(cast_value.between(0, 255), cast_value)
            if (type_name, self.length) == ("integer", 1)
            else cast_value
        )

    def text_limit(self) -> int | None:
        """Return the maximum string length, if any: ``precision`` if set, otherwise ``length``."""
        limit = self.precision or self.length or 0
        return (
            limit
            if self.data_type.lower() in ("string", "character") and limit > 0
            else None
        )

    def default(self) -> str:
        """Return the default without the enclosing parentheses that catalogs add, or an empty string if unset."""
        text = (self.default_value or "").strip()
        while text.startswith("(") and text.endswith(")"):
            text = text[1:-1]
        return text

    def has_default(self) -> bool:
        """Return whether the attribute has an identity, a sequence or a non-null default."""
        return self.is_counted() or self.default().upper() not in ("", "NULL")

    def sequence(self) -> str | None:
        """Return the sequence name referenced by the default, in upper case and without its schema or quotes."""
        match = re.fullmatch(
            SEQUENCE_DEFAULT_PATTERN, self.default().upper(), re.DOTALL
        )
        return match and match["name"].strip('[]" ')

    def is_counted(self) -> bool:
        """Return whether values are generated by an identity or a sequence."""
        return self.identity_seed is not None or self.sequence() is not None

    def counter(self) -> SequenceSpec:
        """Return the start value and increment of an identity or sequence attribute."""
        return SequenceSpec(
            1 if self.identity_seed is None else self.identity_seed,
            self.identity_step or 1,
        )


def names_by_position(
    attributes: Sequence[Attribute], position_field: str = "key_position"
) -> tuple[str, ...]:
    """Return the names of the attributes that have ``position_field`` set, ordered by that field."""
    positions = [
        (getattr(attribute, position_field), attribute.attribute)
        for attribute in attributes
    ]
    return tuple(name for _, name in sorted(pair for pair in positions if pair[0]))


def get_attributes(contract: DataFrame, item: str) -> list[Attribute]:
    """Return an item's attributes in ordinal order. Only column metadata is collected to the driver."""
    fields = [name for name in Attribute._fields if name in contract.columns]
    rows = contract.filter(F.col("item") == item).select(*fields).collect()
    attributes = sorted(
        (Attribute(**row.asDict()) for row in rows),
        key=lambda attribute: attribute.ordinal,
    )
    if not attributes:
        raise KeyError(f"The contract has no item {item!r}")
    if len({attribute.ordinal for attribute in attributes}) < len(attributes):
        raise ValueError(
            f"The contract has several items named {item!r}; filter it by datastore and schema"
        )
    return attributes


def value_checks(df: DataFrame, attribute: Attribute) -> dict[str, Column]:
    """Return the conditions that flag an attribute's invalid values, keyed by violation type."""
    if attribute.attribute not in df.columns:
        return {"missing": F.lit(True)} if attribute.required else {}
    value, checks = named(attribute.attribute), {}
    cast_value = attribute.typed(value, df.schema[attribute.attribute].dataType)
    if attribute.text_limit():
        checks["too_long"] = F.length(value.cast("string")) > attribute.text_limit()
    if cast_value is not value:
        checks["wrong_type"] = is_invalid(value.cast("string"), cast_value)
    if attribute.required:
        # A blank counts as a value only for string types. Any other type would store it as null.
        checks["missing"] = (
            value.isNull()
            if cast_value is value
            else cast_value.isNull() & ~checks["wrong_type"]
        )
    return checks


def find_violations(df: DataFrame, attributes: Sequence[Attribute]) -> DataFrame:
    """Return the key columns, ``column_name``, ``violation`` and ``row_count`` for each contract violation.

    Violations are ``missing``, ``too_long``, ``wrong_type`` and, with an empty column name,
    ``duplicate_key``. Only invalid rows and the key columns are shuffled.
    """
    keys = names_by_position(attributes)

    def build_violation_columns(column_name: str, violation: str) -> list[Column]:
        return [
            F.lit(column_name).alias("column_name"),
            F.lit(violation).alias("violation"),
        ]

    checks = [
        (condition, F.struct(*build_violation_columns(attribute.attribute, violation)))
        for attribute in attributes
        for violation, condition in value_checks(df, attribute).items()
    ]
    invalid_df = df.filter(
        reduce(or_, [condition for condition, _ in checks], F.lit(False))
    )
    violation_array = F.array(*starmap(F.when, checks)).cast(
        "array<struct<column_name: string, violation: string>>"
    )
    violations_df = invalid_df.select(*keys, F.inline(violation_array)).filter(
        F.col("violation").isNotNull()
    )
    counts_df = violations_df.groupBy(*keys, "column_name", "violation").agg(
        F.count("*").alias("row_count")
    )
    if not keys:
        return counts_df
    duplicates_df = (
        df.groupBy(*keys).agg(F.count("*").alias("row_count")).filter("row_count > 1")
    )
    return counts_df.unionByName(
        duplicates_df.select("*", *build_violation_columns("", "duplicate_key"))
    )


def _name_based_uuid(name: Column) -> Column:
    """Generate a deterministic UUID from ``name``. Unlike a random UUID, it is stable across task retries."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def _with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Apply ``number_rows`` to a DataFrame with arbitrary column names and types."""
    sort_keys = {
        f"key_{index}": key
        for index, key in enumerate(comparable_columns(df, order_by))
    }
    wrapped_df = df.select(
        F.struct("*").alias("row"),
        *[key.alias(alias) for alias, key in sort_keys.items()],
    )
    return number_rows(wrapped_df, list(sort_keys)).select(
        "row.*", F.col("position").alias(output_column)
    )


def fill_sequence_values(
    df: DataFrame,
    attribute: Attribute,
    order_by: Sequence[str],
    run_id: str,
    sequences: Sequences | None = None,
) -> DataFrame:
    """Fill nulls in an identity or sequence column in ``order_by`` order, continuing past all existing values.

    If ``sequences`` is given, values are reserved there under the sequence name, falling back to the attribute's name.
    """
    name = attribute.attribute
    spec = attribute.counter()
    position_column = unique_column_name("position", df.columns)
    if name not in df.columns:
        df = df.withColumn(name, F.lit(None).cast(attribute.spark_type()))
        position_column = unique_column_name(position_column, [name])
    value = named(name)
    missing_df = df.filter(named(name).isNull())
    high_water_mark = df.agg(
        (F.max if spec.step > 0 else F.min)(value.try_cast("bigint"))
    ).first()[0]
    spec = spec.past(high_water_mark)
    if sequences is not None:
        consumer = f"{attribute.item}.{name}"
        row_keys_df = missing_df.select(*map(named, order_by))
        spec = sequences.reserve(
            attribute.sequence() or consumer, run_id, consumer, row_keys_df, spec
        )
    sequence_value = spec.value_at(named(position_column)).try_cast(
        df.schema[name].dataType
    )
    filled_df = (
        _with_row_number(missing_df, order_by, position_column)
        .withColumn(name, sequence_value)
        .drop(position_column)
    )
    return df.filter(value.isNotNull()).union(filled_df)


def _default_value(
    attribute: Attribute, position: Column, run_time: datetime, run_id: str
) -> Column:
    default = attribute.default()
    if attribute.is_counted():
        return attribute.counter().value_at(position)
    if default.upper() == "NEWID()":
        return _name_based_uuid(
            F.concat(
                F.lit(f"{run_id}/{attribute.item}/{attribute.attribute}/"), position
            )
        )
    if default.upper() in RUN_TIME_DEFAULTS:
        return F.lit(run_time.isoformat())
    if quoted := re.fullmatch(r"N?'(.*)'", default, re.DOTALL):
        return F.lit(quoted[1].replace("''", "'"))
    return F.lit(default if attribute.has_default() else None)


def with_defaults(
    df: DataFrame,
    attributes: Sequence[Attribute],
    order_by: Sequence[str],
    run_time: datetime,
    run_id: str,
    fill_nulls: bool = False,
    sequences: Sequences | None = None,
) -> DataFrame:
    """Select the contract's columns, filling missing columns (and nulls, if ``fill_nulls``) with their defaults.

    A default is a literal, the run time, a generated UUID, or a sequence value assigned in ``order_by`` order.
    Defaults that cannot be cast become null. UUIDs differ between runs as long as ``run_id`` does. Sequence values
    never duplicate a value already in the column. To keep a named sequence unique across tables and runs as well,
    pass the same ``sequences`` store to all of them.
    """
    names = [attribute.attribute for attribute in attributes]
    columns = []
    needs_row_numbers = False
    position_column = unique_column_name("position", [*names, *df.columns])
    for name, attribute in zip(names, attributes):
        shared_store = sequences if attribute.sequence() else None
        if attribute.is_counted() and (
            fill_nulls if name in df.columns else shared_store is not None
        ):
            df = fill_sequence_values(df, attribute, order_by, run_id, shared_store)
        is_present = name in df.columns
        if is_present and (
            attribute.is_counted() or not (fill_nulls and attribute.has_default())
        ):
            columns.append(named(name))
            continue
        needs_row_numbers |= (
            attribute.is_counted() or attribute.default().upper() == "NEWID()"
        )
        default = _default_value(
            attribute, named(position_column), run_time, run_id
        ).try_cast(attribute.spark_type())
        filled = (
            F.coalesce(named(name), default.try_cast(df.schema[name].dataType))
            if is_present
            else default
        )
        columns.append(filled.alias(name))
    df = df.drop(*[name for name in df.columns if name not in (*order_by, *names)])
    return (
        _with_row_number(df, order_by, position_column) if needs_row_numbers else df
    ).select(*columns)
