"""Strict conversion of raw field text to data dictionary types.

Column types are resolved per row: ``spec`` is any struct with a lowercase ``sql_type``, ``column_length`` and
``decimal_places``. A single query plan can therefore convert the columns of all files, and with a literal spec
Catalyst constant-folds the unused branches. Formats are validated before casting because Spark's casts are
lenient: they drop digits, accept exponents and complete partial dates.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordferry.functions.lists import let

INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}
CONVERTED_TYPES = (*INTEGER_BITS, "decimal", "date", "time", "datetime2")
# Types whose canonical form is zero-padded and so differs from the plain string value.
PADDED_TYPES = ("decimal", "datetime2")
MAX_DIGITS = 38
CELL_PLACES = 10
CELL_SLOTS = {
    "text": "string",
    "integer": "bigint",
    "decimal": f"decimal({MAX_DIGITS},{CELL_PLACES})",
    "date": "date",
    "timestamp": "timestamp_ntz",
}

_INTEGER = "[+-]?0*[0-9]{1,19}"
_DECIMAL = r"[+-]?[0-9]++(?:\.[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATETIME = rf"{_DATE} {_TIME}(?:\.[0-9]{{1,7}})?"


class ColumnType(NamedTuple):
    """A data dictionary type that is known when the query plan is built."""

    sql_type: str | None
    column_length: int | None = None
    decimal_places: int | None = None

    def spec(self) -> Column:
        """Return the type as a literal struct."""
        return F.struct(
            F.lit((self.sql_type or "").lower()).alias("sql_type"),
            F.lit(self.column_length).cast("int").alias("column_length"),
            F.lit(self.decimal_places).cast("int").alias("decimal_places"),
        )

    def spark_type(self) -> str:
        """Return the Spark type that represents every valid value losslessly."""
        type_name = (self.sql_type or "").lower()
        if type_name in INTEGER_BITS or type_name == "date":
            return type_name
        if type_name == "datetime2":
            return "timestamp_ntz"
        if type_name == "decimal":
            precision = (
                MAX_DIGITS
                if self.column_length is None or self.column_length < 0
                else self.column_length
            )
            scale = max(self.decimal_places or 0, 0)
            if max(scale, 1) <= precision <= MAX_DIGITS:
                return f"decimal({precision},{scale})"
        return "string"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Parse trimmed text (an optional sign and ASCII digits) as an integer; null if malformed or out of range."""
    return F.when(_full_match(text, _INTEGER), text.try_cast(type_name))


def parse_double(text: Column) -> Column:
    """Parse trimmed text (plain decimal notation of any length) as a double; null if malformed."""
    return F.when(_full_match(text, _DECIMAL), text.try_cast("double"))


def fits_signed_integer(number: Column, bits: int) -> Column:
    """Return whether a number fits in a signed integer of the given bit width."""
    return number.between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


def _decimal_digit_limits(spec: Column) -> tuple[Column, Column]:
    """Return the maximum number of digits before and after the decimal point."""
    precision = F.when(spec["column_length"] >= 0, spec["column_length"]).otherwise(
        MAX_DIGITS
    )
    scale = F.greatest(spec["decimal_places"], F.lit(0))
    return precision - scale, scale


def _significant_digits(text: Column) -> tuple[Column, Column]:
    """Return the integer digits without leading zeros and the fractional digits without trailing zeros."""
    int_part = F.ltrim(F.substring_index(text, ".", 1), F.lit("+-0"))
    return int_part, F.when(
        text.contains("."), F.rtrim(F.substring_index(text, ".", -1), F.lit("0"))
    ).otherwise("")


def _is_decimal(text: Column, spec: Column) -> Column:
    (max_int_digits, scale), (int_part, frac_part) = _decimal_digit_limits(
        spec
    ), _significant_digits(text)
    return (
        _full_match(text, _DECIMAL)
        & (F.length(int_part) <= max_int_digits)
        & (F.length(frac_part) <= scale)
    )


def _format_decimal(text: Column, spec: Column) -> Column:
    (_, scale), (int_part, frac_part) = _decimal_digit_limits(
        spec
    ), _significant_digits(text)
    return F.concat(
        F.when(text.startswith("-") & text.rlike("[1-9]"), "-").otherwise(""),
        F.when(int_part == "", "0").otherwise(int_part),
        F.when(
            scale > 0, F.concat(F.lit("."), F.rpad(frac_part, scale, "0"))
        ).otherwise(""),
    )


def _format_datetime(text: Column) -> Column:
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")
    )


def _has_valid_date(text: Column, pattern: str) -> Column:
    return (
        _full_match(text, pattern)
        & F.substring(text, 1, 10).try_cast("date").isNotNull()
    )


def _is_text(sql_type: Column) -> Column:
    return sql_type.isNull() | ~sql_type.isin(*CONVERTED_TYPES)


def canonical_text(raw: Column, spec: Column) -> Column:
    """Normalize ``raw`` to the canonical string for its type, or null if it is null, empty or invalid.

    Spaces around numbers, dates and times are ignored. Values are never rounded, but fractional seconds
    are truncated to six digits. All other types are treated as text and returned unchanged.
    """
    sql_type, text = spec["sql_type"], F.trim(raw)
    case_expr = F.when(_is_text(sql_type), raw)
    for int_type in INTEGER_BITS:
        case_expr = case_expr.when(
            sql_type == int_type, parse_integer(text, int_type).cast("string")
        )
    return (
        case_expr.when(
            (sql_type == "decimal") & _is_decimal(text, spec),
            _format_decimal(text, spec),
        )
        .when((sql_type == "date") & _has_valid_date(text, _DATE), text)
        .when((sql_type == "time") & _full_match(text, _TIME), text)
        .when(
            (sql_type == "datetime2") & _has_valid_date(text, _DATETIME),
            _format_datetime(text),
        )
    )


def is_invalid(raw: Column, canonical: Column) -> Column:
    """Return whether conversion failed for a value that was neither null nor only spaces."""
    return raw.isNotNull() & (F.trim(raw) != "") & canonical.isNull()


def value_status(raw: Column, canonical: Column) -> Column:
    """Classify a value as ``valid``, ``empty`` or ``invalid``."""
    return (
        F.when(canonical.isNotNull(), "valid")
        .when(F.trim(raw) != "", "invalid")
        .otherwise("empty")
    )


def is_too_long(raw: Column, spec: Column) -> Column:
    """Return whether text exceeds the declared length of its char or varchar column, in code points."""
    limit = spec["column_length"]
    return F.coalesce(
        spec["sql_type"].isin("char", "varchar")
        & (limit > 0)
        & (F.length(raw) > limit),
        F.lit(False),
    )


def spark_type_name(spec: Column) -> Column:
    """Return the Spark type name for ``spec``; the column expression equivalent of ``ColumnType.spark_type``."""
    sql_type, (max_int_digits, scale) = spec["sql_type"], _decimal_digit_limits(spec)
    fits_decimal = (sql_type == "decimal") & (max_int_digits + scale).between(
        F.greatest(scale, F.lit(1)), MAX_DIGITS
    )
    case_expr = F.when(sql_type.isin(*INTEGER_BITS, "date"), sql_type).when(
        sql_type == "datetime2", "timestamp_ntz"
    )
    return case_expr.when(
        fits_decimal, F.format_string("decimal(%d,%d)", max_int_digits + scale, scale)
    ).otherwise("string")


def _null_cell_slots() -> dict[str, Column]:
    return {
        slot: F.expr(f"CAST(NULL AS {data_type}) AS {slot}")
        for slot, data_type in CELL_SLOTS.items()
    }


def to_typed_cell(raw: Column, spec: Column) -> Column:
    """Parse ``raw`` into a struct with the matching ``CELL_SLOTS`` field set; null if ``canonical_text`` is null.

    Cells let a single query plan process typed values from thousands of tables with different schemas. Decimal
    columns that are too wide for the decimal slot are stored losslessly as text.
    """
    null_slots = _null_cell_slots()

    def make_cell(slot: str, value: Column) -> Column:
        return F.struct(
            *(
                null_slots | {slot: value.try_cast(CELL_SLOTS[slot]).alias(slot)}
            ).values()
        )

    sql_type, text = spec["sql_type"], F.trim(raw)
    max_int_digits, scale = _decimal_digit_limits(spec)
    fits_slot = (max_int_digits <= MAX_DIGITS - CELL_PLACES) & (scale <= CELL_PLACES)
    decimal_cell = F.when(fits_slot, make_cell("decimal", text)).otherwise(
        make_cell("text", _format_decimal(text, spec))
    )
    case_expr = F.when(raw.isNull(), None).when(
        _is_text(sql_type), make_cell("text", raw)
    )
    for int_type in INTEGER_BITS:
        case_expr = case_expr.when(
            (sql_type == int_type) & parse_integer(text, int_type).isNotNull(),
            make_cell("integer", text),
        )
    return (
        case_expr.when((sql_type == "decimal") & _is_decimal(text, spec), decimal_cell)
        .when(
            (sql_type == "date") & _has_valid_date(text, _DATE), make_cell("date", text)
        )
        .when((sql_type == "time") & _full_match(text, _TIME), make_cell("text", text))
        .when(
            (sql_type == "datetime2") & _has_valid_date(text, _DATETIME),
            make_cell("timestamp", text),
        )
    )


def cell_to_value(cell: Column, spark_type: str) -> Column:
    """Extract the value of a typed cell as ``spark_type``. Any cell can be read as a string."""
    if spark_type == "string":
        decimal_text = F.regexp_replace(
            cell["decimal"].try_cast("string"), r"\.?0+\z", ""
        )
        other_texts = [
            cell[slot].cast("string") for slot in CELL_SLOTS if slot != "decimal"
        ]
        return F.coalesce(*other_texts, decimal_text)
    if spark_type.startswith("decimal"):
        return F.coalesce(
            cell["decimal"].cast(spark_type), cell["text"].cast(spark_type)
        )
    return cell[
        {"date": "date", "timestamp_ntz": "timestamp"}.get(spark_type, "integer")
    ].cast(spark_type)


def value_to_cell(value: Column, spark_type: str) -> Column:
    """Wrap a value in a typed cell; the inverse of ``cell_to_value``."""
    slot = {"string": "text", "date": "date", "timestamp_ntz": "timestamp"}.get(
        spark_type, "integer"
    )
    if spark_type.startswith("decimal"):
        precision, scale = map(int, re.findall(r"\d+", spark_type))
        slot = (
            "decimal"
            if precision - scale <= MAX_DIGITS - CELL_PLACES and scale <= CELL_PLACES
            else "text"
        )
    return F.struct(
        *(
            _null_cell_slots() | {slot: value.try_cast(CELL_SLOTS[slot]).alias(slot)}
        ).values()
    )


def pad_to_canonical_text(text: Column, spec: Column) -> Column:
    """Pad the string value of a cell already typed by ``spec`` to its ``canonical_text``, without revalidating."""
    sql_type = spec["sql_type"]
    padded = F.when(sql_type == "decimal", _format_decimal(text, spec)).when(
        sql_type == "datetime2", _format_datetime(text)
    )
    return padded.otherwise(text)


def format_value(value: Column, spark_type: str) -> Column:
    """Return the ``canonical_text`` of a value that already has its column's exact Spark type."""
    text = value.try_cast("string")
    return _format_datetime(text) if spark_type == "timestamp_ntz" else text


def format_cell(cell: Column, spec: Column) -> Column:
    """Return the ``canonical_text`` of a typed cell."""
    return let(cell_to_value(cell, "string"), lambda text: canonical_text(text, spec))
