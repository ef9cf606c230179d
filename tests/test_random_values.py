"""Compare value rules with pure Python reference implementations on thousands of fuzzed synthetic strings."""

import base64
import random
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from functools import cache

import pytest
from pyspark.sql import functions as F

from recordferry.functions.conversions import (
    STANDARD_CONVERSIONS,
    decode_base64,
    decode_utf8,
)
from recordferry.functions.typed_values import (
    INTEGER_BITS,
    ColumnType,
    canonical_text,
    cell_to_value,
    to_typed_cell,
)
from recordferry.operators.frames import create_local_dataframe
from recordferry.plans.records.feed import live_records
from recordferry.plans.records.layouts import layout_columns
from recordferry.plans.records.profiling import undeclared_fields
from tests.support import assert_rows, make_change_row, make_dictionary_row, table

NUMBERS = [
    "0",
    "-32768",
    "+2147483647",
    "9223372036854775807",
    "12.50",
    "0" * 45 + "1." + "0" * 45,
    "9" * 28,
]
DATETIME_STRINGS = [
    "2024-02-29",
    "0001-01-01",
    "23:59:59",
    "1900-02-28 23:59:59",
    "2024-12-31 00:00:00.123456",
]
DECIMAL_TYPES = [
    ColumnType("decimal", *precision_and_scale)
    for precision_and_scale in ((4, 2), (28, 0), (38, 12))
]
DATETIME_FORMATS = {
    "date": "%Y-%m-%d",
    "time": "%H:%M:%S",
    "datetime2": "%Y-%m-%d %H:%M:%S",
}


def fuzz_strings(seed_strings, alphabet, count=3000):
    """Return distinct variants of the seed strings with up to three characters inserted, replaced or removed."""
    rng, variants = random.Random(7), set()
    for _ in range(count):
        text = rng.choice(seed_strings)
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        variants.add(text)
    return sorted(variants)


def parse_value(raw, column_type):
    """Parse a string as the given column type, returning None if it is invalid."""
    text = raw.strip(" ")
    sql_type = column_type.sql_type
    if sql_type in INTEGER_BITS:
        limit = 2 ** (INTEGER_BITS[sql_type] - 1)
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
            else None
        )
    if sql_type == "decimal":
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
            return None
        unscaled_value = Fraction(text) * 10**column_type.decimal_places
        return (
            Decimal(text)
            if unscaled_value.denominator == 1
            and abs(unscaled_value) < 10**column_type.column_length
            else None
        )
    pattern = re.sub(
        "%.", "[0-9]{2}", DATETIME_FORMATS[sql_type].replace("%Y", "[0-9]{4}")
    )
    match = re.fullmatch(rf"({pattern})(?:\.([0-9]{{1,7}}))?", text)
    if not match or (match[2] and sql_type != "datetime2"):
        return None
    try:
        timestamp = datetime.strptime(match[1], DATETIME_FORMATS[sql_type]).replace(
            microsecond=int((match[2] or "").ljust(6, "0")[:6])
        )
    except ValueError:
        return None
    return {"date": timestamp.date(), "time": text, "datetime2": timestamp}[sql_type]


@pytest.mark.parametrize(
    "kind",
    [*map(ColumnType, [*INTEGER_BITS, *DATETIME_FORMATS]), *DECIMAL_TYPES],
    ids=str,
)
def test_type_casting_matches_python(spark, kind):
    samples = fuzz_strings(
        DATETIME_STRINGS if kind.sql_type in DATETIME_FORMATS else NUMBERS,
        "0123456789" * 2 + " +-.:eT\n１",
    )
    raw_col = F.col("raw")
    spark_type = kind.spark_type()
    typed_df = create_local_dataframe(spark, zip(samples), "raw string").select(
        raw_col,
        canonical_text(raw_col, kind.spec()).cast(spark_type),
        cell_to_value(to_typed_cell(raw_col, kind.spec()), spark_type),
    )
    assert_rows(
        typed_df,
        [(text, parse_value(text, kind), parse_value(text, kind)) for text in samples],
    )


def test_base64_decoding_matches_python(spark):
    def decode_in_python(text):
        stripped = re.sub("[ \t\r\n]", "", text)
        try:
            return (
                None
                if len(stripped) % 4
                else base64.b64decode(stripped, validate=True).decode()
            )
        except ValueError:
            return None

    samples = fuzz_strings(
        [base64.b64encode(text.encode()).decode() for text in ("", "a", "né", "📦 ok")],
        "AQz9+/= \n-é",
    )
    decoded_df = create_local_dataframe(spark, zip(samples), "raw string").select(
        "raw", decode_utf8(decode_base64(F.col("raw")))
    )
    assert_rows(decoded_df, [(text, decode_in_python(text)) for text in samples])


def test_case_conversions_follow_full_unicode_mapping(spark):
    samples = fuzz_strings(["ΟΔΟΣ", "straße", "İi"], "Σσßŉǅﬁıİ é́", 500)
    conversion_cols = [
        STANDARD_CONVERSIONS[name](F.col("raw")) for name in ("UpperCase", "LowerCase")
    ]
    converted_df = create_local_dataframe(spark, zip(samples), "raw string").select(
        conversion_cols
    )
    assert_rows(converted_df, [(text.upper(), text.lower()) for text in samples])


def test_nearest_names_match_brute_force_search(spark):
    @cache
    def edit_distance(a, b):
        if not a or not b:
            return len(a + b)
        return min(
            edit_distance(a[1:], b) + 1,
            edit_distance(a, b[1:]) + 1,
            edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        )

    def find_nearest_name(name):
        distance, nearest_name = min(
            (edit_distance(name.upper(), candidate.upper()), candidate)
            for candidate in declared_names
        )
        return (nearest_name, distance) if distance <= 2 else (None, None)

    declared_names = ["A", "AB_CD", "AB_CE", "GRÖSSE", "📦_QTY", ""]
    undeclared_names = [
        name
        for name in fuzz_strings(declared_names, "Aab_Eßé📦", 900)
        if name not in declared_names
    ]
    dictionary_df = table(
        spark,
        "data_dictionary",
        [make_dictionary_row(name, f"T{len(name)}") for name in declared_names],
    )
    feed_df = table(
        spark,
        "legacy_records",
        [make_change_row(1, 1, *[(name, None) for name in undeclared_names])],
    )
    undeclared_df = undeclared_fields(
        live_records(feed_df), layout_columns(dictionary_df, 242)
    )
    assert_rows(
        undeclared_df.select("field_name", "nearest_name", "distance"),
        [(name, *find_nearest_name(name)) for name in undeclared_names],
    )
