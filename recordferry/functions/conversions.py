"""Base64 decoding and conversion rules, applied to staging values before type casting."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

NO_RULE = "No Rule"


class PythonConversion(NamedTuple):
    """A conversion implemented as a Python function that takes a string and returns a string or None.

    If the function raises an exception or returns any other type, only that value fails.
    """

    function: Callable[[str], str | None]

    def attempt(self, data: bytes) -> tuple[bytes | None, bool]:
        """Apply the function and return ``(result, failed)``. The input and result are UTF-8 encoded."""
        try:
            result = self.function(data.decode())
            return None if result is None else str.encode(result), False
        except MemoryError:
            raise
        except (Exception, SystemExit):
            return None, True


# A conversion is either a native column function (fastest) or a ``PythonConversion``.
Conversions = Mapping[str, Callable[[Column], Column] | PythonConversion]

# Extend with ``{**STANDARD_CONVERSIONS, "Name": conversion}``.
STANDARD_CONVERSIONS: Conversions = {
    "TrimSpaces": F.trim,
    "UpperCase": F.upper,
    "LowerCase": F.lower,
    "DigitsOnly": lambda text: F.regexp_replace(text, "[^0-9]+", ""),
    "BlankToNull": lambda text: F.when(F.trim(text) != "", text),
}


def filter_python_conversions(conversions: Conversions) -> dict[str, PythonConversion]:
    """Return the conversions that run in Python rather than in the JVM."""
    return {
        name: conversion
        for name, conversion in conversions.items()
        if isinstance(conversion, PythonConversion)
    }


def apply_conversion(
    text: Column, function_name: Column, conversions: Conversions
) -> Column:
    """Apply the conversion named by ``function_name`` to ``text``. Return null for unknown or Python conversions."""
    case_expr = F.when(function_name == NO_RULE, text)
    for name, conversion in conversions.items():
        if not isinstance(conversion, PythonConversion):
            case_expr = case_expr.when(
                function_name == name, conversion(text).cast("string")
            )
    return case_expr


def apply_python_conversions(
    texts: Column, function_names: Column, conversions: Conversions
) -> Column:
    """Apply Python conversions to an array of strings, returning a ``(value, failed)`` struct per element.

    Elements without a Python conversion are set to null before leaving the JVM, and nulls stay null in the result.
    One UDF call handles all functions for a whole batch of rows, which Spark does not allow inside an array lambda.
    """
    python_conversions = filter_python_conversions(conversions)
    result_type = pa.struct({"value": pa.string(), "failed": pa.bool_()})

    @F.arrow_udf("array<struct<value: string, failed: boolean>>")
    def dispatch(batch: pa.Array) -> pa.Array:
        calls = batch.flatten()
        results = pa.array(
            [
                python_conversions[call["name"]].attempt(call["data"])
                for call in calls.drop_null().to_pylist()
            ],
            result_type,
        )
        result_indices = pc.if_else(
            calls.is_valid(),
            pc.cumulative_sum(calls.is_valid().cast(pa.int64()), start=-1),
            None,
        )
        return pa.ListArray.from_arrays(
            pc.subtract(batch.offsets, batch.offsets[0]), results.take(result_indices)
        )

    def build_call(text: Column, name: Column) -> Column:
        return F.when(
            text.isNotNull() & name.isin(*python_conversions),
            F.struct(name.alias("name"), text.cast("binary").alias("data")),
        )

    return dispatch(
        F.coalesce(F.zip_with(texts, function_names, build_call), F.array())
    )


def is_known_function(function_name: Column, conversions: Conversions) -> Column:
    """Check whether ``function_name`` is a registered conversion or ``NO_RULE``."""
    return function_name.isin(NO_RULE, *conversions)


def decode_base64(text: Column) -> Column:
    """Decode standard padded base64 to bytes, ignoring whitespace. Return null for malformed input."""
    stripped = F.regexp_replace(text, r"[ \t\r\n]+", "")
    is_valid = stripped.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (
        F.length(stripped) % 4 == 0
    )
    return F.unbase64(F.when(is_valid, stripped))


def decode_utf8(data: Column) -> Column:
    """Decode bytes to a string. Return null for invalid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))
