"""Array expressions that run in near-linear time in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` references it for every element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def group_consecutive(entries: Column, key: str) -> Column:
    """Split an array of structs into groups of consecutive elements with the same non-null ``key``."""

    def split_into_groups(entries: Column) -> Column:
        def mark_group_start(entry: Column, index: Column) -> Column:
            return F.when(~entry[key].eqNullSafe(F.get(entries, index - 1)[key]), index)

        def build_groups(start_indices: Column) -> Column:
            def slice_group(start: Column, group_index: Column) -> Column:
                return F.slice(
                    entries,
                    start + 1,
                    F.coalesce(F.get(start_indices, group_index + 1), F.size(entries))
                    - start,
                )

            return F.transform(start_indices, slice_group)

        return let(
            F.array_compact(F.transform(entries, mark_group_start)), build_groups
        )

    return let(entries, split_into_groups)


def binary_search(entries: Column, key: str, target: Column) -> Column:
    """Binary search an array sorted by ``key`` for the struct whose key equals ``target``. Return null if not found."""

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(entries, next_index)[key] <= target, next_index).otherwise(
            index
        )

    def get_match(index: Column) -> Column:
        return F.when(F.get(entries, index)[key] == target, F.get(entries, index))

    return F.aggregate(
        F.sequence(F.log2(F.size(entries) + 1).cast("int"), F.lit(0)),
        F.lit(0),
        advance,
        get_match,
    )
