"""Mappings between catalog, staging table, contract and runtime data types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNBOUNDED = -1

# Maps LIKE patterns for uppercase catalog types to contract types. The first match wins.
CATALOG_TYPES = (
    ("NVARCHAR%", "String"),
    ("%INT", "Integer"),
    ("%IDENTITY", "Integer"),
    ("DATETIME%", "Datetime"),
    ("NUMERIC%", "NUMERIC"),
    ("DECIMAL%", "NUMERIC"),
    ("SMALLMONEY%", "Float"),
    ("MONEY%", "Float"),
    ("NCHAR%", "Character"),
    ("CHAR%", "Character"),
    ("VARCHAR%", "String"),
    ("NAME", "String"),
    ("FLAG", "Boolean"),
    ("UNIQUEIDENTIFIER", "Guid"),
)

# Maps LIKE patterns for uppercase stage types to contract type, length, precision and scale.
STAGE_TYPES = (
    ("VARCHAR%MAX)", "String", UNBOUNDED, None, None),
    ("VARCHAR%", "String", 255, None, None),
    ("%INT", "Integer", None, None, None),
    ("DATETIME%", "Datetime", None, 7, None),
    ("NUMERIC%", "NUMERIC", None, 30, 0),
)


def _first_match(
    text: Column, cases: Sequence[tuple[str, Column | str]], default: Column
) -> Column:
    (pattern, value), *remaining_cases = cases
    case_expr = F.when(text.like(pattern), value)
    for pattern, value in remaining_cases:
        case_expr = case_expr.when(text.like(pattern), value)
    return case_expr.otherwise(default)


def catalog_contract_type(type_name: Column) -> Column:
    """Map a catalog type to its contract type. Unmapped types pass through in uppercase."""
    upper_name = F.upper(type_name)
    return _first_match(upper_name, CATALOG_TYPES, upper_name)


def sized_type(
    data_type: str,
    length: int | None = None,
    precision: int | None = None,
    scale: int | None = None,
) -> Column:
    """Build a literal struct of contract type, length, precision and scale."""
    sizes = {"length": length, "precision": precision, "scale": scale}
    return F.struct(
        F.lit(data_type).alias("data_type"),
        *[F.lit(size).cast("int").alias(name) for name, size in sizes.items()],
    )


def stage_contract_type(stage_type: Column) -> Column:
    """Map a stage type to a ``sized_type`` struct. Unknown types get an empty name and null sizes."""
    cases = [(pattern, sized_type(*definition)) for pattern, *definition in STAGE_TYPES]
    return _first_match(F.upper(stage_type), cases, sized_type(""))


def runtime_type(data_type: Column, length: Column, scale: Column) -> Column:
    """Map an uppercase warehouse type to the runtime type exposed to programs, or null if it is unmapped."""
    return (
        F.when(data_type.isin("INT", "SMALLINT"), "int")
        .when(data_type == "BIGINT", "long")
        .when((data_type == "CHAR") & (length == 1), "char")
        .when(data_type.isin("CHAR", "VARCHAR", "DATETIME2"), "string")
        .when(data_type.isin("DATE", "TIME"), F.lower(data_type))
        .when(
            data_type == "DECIMAL",
            F.when(length == 28, "long").when(scale == 0, "int").otherwise("double"),
        )
    )
