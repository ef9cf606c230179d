"""Data profiling for the fields of legacy files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.functions.occurrences import field_names
from recordferry.functions.typed_values import (
    INTEGER_BITS,
    ColumnType,
    canonical_text,
    parse_integer,
    fits_signed_integer,
)
from recordferry.operators.sketches import text_statistics
from recordferry.operators.skew import join_lookup
from recordferry.plans.records.feed import record_fields
from recordferry.plans.records.layouts import LAYOUT_KEY, layout_tables

FIELD_KEY = ["file_source", "field_name"]

# Candidate types tried after the integer types, narrowest first, and the percentage of values that must be valid.
OTHER_CANDIDATE_TYPES = (
    ColumnType("decimal", 38, 10),
    ColumnType("date"),
    ColumnType("time"),
    ColumnType("datetime2"),
)
MIN_FIT_PERCENT = 90


def _explode_field_values(records: DataFrame) -> DataFrame:
    pairs = records.select("file_source", F.inline("field_pairs"))
    return pairs.withColumnRenamed("name", "field_name").filter(
        F.col("field_name").isNotNull()
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Compute exact counts, maximum length and mode per field. Values are pre-aggregated before the shuffle."""
    values = record_fields(records).select(
        *FIELD_KEY, F.posexplode("field_values").alias("index", "value")
    )
    value_counts = values.groupBy(*FIELD_KEY, "value").agg(
        F.count("*").alias("times"),
        F.count_if(F.col("index") == 0).alias("firsts"),
        F.max("index").alias("last_index"),
    )
    value, frequency = F.col("value"), F.col("times")
    return value_counts.groupBy(FIELD_KEY).agg(
        F.sum("firsts").alias("record_count"),
        F.sum(frequency).alias("occurrence_count"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        (F.max("last_index") + 1).alias("max_occurrences"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        F.min(F.when(value.isNotNull(), F.struct(-frequency, value)))["value"].alias(
            "top_value"
        ),
    )


def field_statistics(feed: DataFrame) -> DataFrame:
    """Estimate distinct counts and value lengths per field in a single pass over the raw feed."""
    return text_statistics(_explode_field_values(feed), FIELD_KEY, "value")


def inferred_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits nearly all non-blank values of each field, falling back to varchar."""
    value = F.col("value")
    values = (
        _explode_field_values(records)
        .filter(F.trim(value) != "")
        .withColumn("number", parse_integer(F.trim(value)))
    )
    checks = {
        name: fits_signed_integer(F.col("number"), bits)
        for name, bits in INTEGER_BITS.items()
    }
    checks |= {
        dtype.sql_type: canonical_text(value, dtype.spec()).isNotNull()
        for dtype in OTHER_CANDIDATE_TYPES
    }
    checks["varchar"] = F.lit(True)
    valid_counts = [
        F.struct(
            F.lit(name).alias("inferred_type"), F.count_if(check).alias("valid_count")
        )
        for name, check in checks.items()
    ]
    field_counts = values.groupBy(FIELD_KEY).agg(
        F.count("*").alias("value_count"), F.array(*valid_counts).alias("tallies")
    )
    matching_types = F.filter(
        "tallies",
        lambda x: x["valid_count"] * 100 >= F.col("value_count") * MIN_FIT_PERCENT,
    )
    return field_counts.withColumn("best", matching_types[0]).select(
        *FIELD_KEY, "value_count", "best.*"
    )


def undeclared_fields(
    records: DataFrame, layouts: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find record fields missing from their layout, with the closest declared name within ``max_distance`` edits.

    Names are aggregated first, so each is compared with its layout once, however many records contain it.
    """
    name = F.col("field_name")
    observed_fields = records.select(
        *LAYOUT_KEY, F.explode(field_names(F.col("field_pairs"))).alias("field_name")
    )
    field_counts = observed_fields.groupBy(*LAYOUT_KEY, name).agg(
        F.count("*").alias("record_count")
    )
    tables = layout_tables(layouts).select(
        *LAYOUT_KEY, F.array_compact("columns.field_name").alias("declared")
    )
    is_declared = F.array_contains("declared", name)
    distances = F.transform(
        "declared",
        lambda other: F.struct(
            F.levenshtein(F.upper(name), F.upper(other), max_distance).alias(
                "distance"
            ),
            other.alias("nearest_name"),
        ),
    )
    nearest = F.when(
        ~is_declared,
        F.array_min(F.filter(distances, lambda match: match["distance"] >= 0)),
    )
    matches = (
        join_lookup(field_counts, tables, LAYOUT_KEY, spread_by=["field_name"])
        .groupBy(*field_counts.columns)
        .agg(
            F.bool_or(is_declared).alias("is_declared"), F.min(nearest).alias("nearest")
        )
    )
    return matches.filter("NOT is_declared").select(
        *field_counts.columns, "nearest.nearest_name", "nearest.distance"
    )
