"""Compare two datasets by key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ComparisonSide(NamedTuple):
    """One side of a comparison: its rows, the compared value, its output name and the label for unmatched keys."""

    rows: DataFrame
    value: Column
    value_name: str
    only_here: str


def diff_by_key(
    left: ComparisonSide, right: ComparisonSide, keys: Sequence[str], differs: str
) -> DataFrame:
    """Return the keys that are missing from one side or have mismatched values, labelled in ``problem``.

    Duplicate keys use their maximum value, and the comparison is null-safe. A single aggregation deduplicates
    and matches both sides, so there is only one shuffle and duplicates are combined before it.
    """
    combined_df = left.rows.select(
        *keys, left.value.alias(left.value_name), F.lit(1).alias("_sides")
    ).unionByName(
        right.rows.select(
            *keys, right.value.alias(right.value_name), F.lit(2).alias("_sides")
        ),
        allowMissingColumns=True,
    )
    value_columns = [left.value_name, right.value_name]
    grouped_df = combined_df.groupBy(*keys).agg(
        F.bit_or("_sides").alias("_sides"),
        *[F.max(name).alias(name) for name in value_columns],
    )
    problem = (
        F.when(F.col("_sides") == 1, left.only_here)
        .when(F.col("_sides") == 2, right.only_here)
        .when(~F.equal_null(*value_columns), differs)
    )
    return grouped_df.select(*keys, problem.alias("problem"), *value_columns).filter(
        F.col("problem").isNotNull()
    )
