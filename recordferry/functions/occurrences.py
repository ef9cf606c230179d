"""Column functions for reading and updating the repeating fields of a record.

A record stores its fields as an array of (name, value) pairs. The nth pair with a given name is occurrence n
of that field (1-based), even if its value is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordferry.functions.lists import group_consecutive, binary_search, let

# Up to this many pairs or names, one scan per name is faster than sorting. Both strategies give the same result.
WIDE_RECORD_THRESHOLD = 48
# Delimiter and null sentinel used when serializing pairs to text.
SEPARATOR, NULL_MARK = "\x1f", "\x1e"


def pairs_to_text(pairs: Column) -> Column:
    """Serialize pairs as all names followed by all values; null if ``text_to_pairs`` cannot round-trip them."""
    names = pairs["name"]
    parts = F.concat(names, pairs["value"])
    joined = F.array_join(parts, " ")
    is_serializable = (
        F.is_valid_utf8(joined)
        & ~joined.contains(SEPARATOR)
        & ~joined.contains(NULL_MARK)
    )
    # With no match, array_contains returns null if any name is null. Once serialized, a null name would be
    # indistinguishable from a null pair.
    has_no_null_names = F.array_contains(names, NULL_MARK).isNotNull()
    return F.when(
        is_serializable & has_no_null_names, F.array_join(parts, SEPARATOR, NULL_MARK)
    )


def text_to_pairs(text: Column) -> Column:
    """Deserialize the output of ``pairs_to_text`` into an array of pairs."""

    def make_pair(name: Column, value: Column) -> Column:
        return F.struct(
            name.alias("name"), F.when(value != NULL_MARK, value).alias("value")
        )

    def zip_halves(parts: Column) -> Column:
        half = (F.size(parts) / 2).cast("int")
        return F.zip_with(
            F.slice(parts, 1, half), F.slice(parts, half + 1, half), make_pair
        )

    return let(F.split(text, SEPARATOR), zip_halves)


def field_names(pairs: Column) -> Column:
    """Return a record's distinct field names, ignoring null pairs and null names."""
    return F.array_except(F.coalesce(pairs["name"], F.array()), F.array(F.lit(None)))


def field_values(pairs: Column, name: Column) -> Column:
    """Return all occurrences of a field in order, or an empty array if the field is missing."""
    return F.coalesce(
        F.filter(pairs, lambda pair: pair["name"] == name)["value"], F.array()
    )


def _group_pairs_by_name(pairs: Column) -> Column:
    def add_index(pair: Column, index: Column) -> Column:
        return F.struct(
            pair["name"].alias("name"),
            index.alias("index"),
            pair["value"].alias("value"),
        )

    named_pairs = F.filter(
        F.transform(pairs, add_index), lambda pair: pair["name"].isNotNull()
    )
    groups = group_consecutive(F.sort_array(named_pairs), "name")
    return F.transform(
        groups,
        lambda group: F.struct(
            group[0]["name"].alias("name"), group["value"].alias("values")
        ),
    )


def is_wide(pairs: Column, names: Column) -> Column:
    """Return whether there are enough pairs and names to justify sorting the record before lookup."""
    return (F.size(pairs) > WIDE_RECORD_THRESHOLD) & (
        F.size(names) > WIDE_RECORD_THRESHOLD
    )


def first_values(pairs: Column, names: Column) -> Column:
    """Return the first occurrence of each named field. Lookups stop at the first match and avoid a per-pair lambda."""

    def look_up(pair_names: Column) -> Column:
        return F.transform(
            names,
            lambda name: get_occurrence(
                pairs, F.array_position(pair_names, name).cast("int")
            )["value"],
        )

    return let(pairs["name"], look_up)


def values_by_name(pairs: Column, names: Column) -> Column:
    """Return ``field_values`` for each name. Wide records are sorted once instead of scanned per name."""

    def look_up(fields: Column) -> Column:
        return F.transform(
            names,
            lambda name: F.coalesce(
                binary_search(fields, "name", name)["values"], F.array()
            ),
        )

    linear_scan = F.transform(names, lambda name: field_values(pairs, name))
    return F.when(
        is_wide(pairs, names), let(_group_pairs_by_name(pairs), look_up)
    ).otherwise(linear_scan)


def grouped_fields(pairs: Column) -> Column:
    """Group a record's pairs into structs of ``field_name`` and ``field_values``."""

    def make_field(name: Column, values: Column) -> Column:
        return F.struct(name.alias("field_name"), values.alias("field_values"))

    return let(
        field_names(pairs),
        lambda names: F.zip_with(names, values_by_name(pairs, names), make_field),
    )


def get_occurrence(values: Column, occurrence: Column | int) -> Column:
    """Return the value at a 1-based occurrence, or null if it is out of bounds."""
    return F.get(values, occurrence - 1)


def set_occurrence(values: Column, occurrence: int, value: Column) -> Column:
    """Replace one occurrence in ``values``, padding the array with nulls if it is too short."""
    if occurrence < 1:
        raise ValueError(f"Occurrences count from 1, not {occurrence}")
    positions = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(occurrence)))
    return F.transform(
        positions,
        lambda pos: F.when(pos == occurrence, value).otherwise(
            get_occurrence(values, pos)
        ),
    )


def set_pair(pairs: Column, name: str, occurrence: int, value: str | None) -> Column:
    """Upsert a field occurrence: replace it in place, or append it after null-padding any missing occurrences."""
    if occurrence < 1:
        raise ValueError(f"Occurrences count from 1, not {occurrence}")

    def make_pair(text: str | None) -> Column:
        return F.struct(
            F.lit(name).alias("name"), F.lit(text).cast("string").alias("value")
        )

    def upsert(indices: Column) -> Column:
        target_index = get_occurrence(indices, occurrence)
        replaced = F.transform(
            pairs,
            lambda pair, index: F.when(
                index == target_index, make_pair(value)
            ).otherwise(pair),
        )
        appended = F.concat(
            pairs,
            F.array_repeat(make_pair(None), occurrence - 1 - F.size(indices)),
            F.array(make_pair(value)),
        )
        return F.when(target_index.isNull(), appended).otherwise(replaced)

    return let(
        F.array_compact(
            F.transform(pairs, lambda pair, index: F.when(pair["name"] == name, index))
        ),
        upsert,
    )


def transpose_fields(fields: Column, num_rows: Column) -> Column:
    """Transpose an array of fields into ``num_rows`` rows, one per occurrence, padding short fields with nulls."""
    return F.transform(
        F.array_repeat(F.lit(0), num_rows),
        lambda _, index: F.transform(fields, lambda values: F.get(values, index)),
    )


def max_occurrence(fields: Column) -> Column:
    """Return the highest occurrence in an array of fields, or 0 if there are none."""
    return F.coalesce(F.array_max(F.transform(fields, F.size)), F.lit(0))


def fill_occurrence_gaps(entries: Column) -> Column:
    """Build a dense array with each struct at its ``occurrence`` and nulls in the gaps.

    ``entries`` must be sorted by occurrence, without duplicates. Runs in time linear in the output size.
    """

    def prepend_nulls(entry: Column, index: Column) -> Column:
        previous = F.coalesce(F.get(entries, index - 1)["occurrence"], F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(None), entry["occurrence"] - previous - 1),
            F.array(entry),
        )

    is_dense = F.try_element_at(entries, F.lit(-1))["occurrence"] == F.size(entries)
    return F.when(is_dense, entries).otherwise(
        F.flatten(F.transform(entries, prepend_nulls))
    )
