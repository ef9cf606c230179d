from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recordferry.functions import conversions, keys, names, occurrences, type_maps
from recordferry.functions.typed_values import (
    ColumnType,
    canonical_text,
    cell_to_value,
    to_typed_cell,
    value_status,
)
from recordferry.operators.frames import create_local_dataframe

# Synthetic raw strings, many deliberately malformed, mapped to their canonical text for each type.
CANONICAL_TEXT_CASES = {
    ColumnType("SmallInt"): {
        "+007": "7",
        " -0 ": "0",
        "-32768": "-32768",
        "32768": None,
        "1.0": None,
        "1\n": None,
    },
    ColumnType("int"): {
        "2147483647": "2147483647",
        "2147483648": None,
        "１２": None,
        "\t1": None,
        "1e3": None,
    },
    ColumnType("bigint"): {
        "0" * 50 + "5": "5",
        str(-(2**63)): str(-(2**63)),
        str(2**63): None,
        "": None,
        "-": None,
    },
    ColumnType("decimal", 5, 2): {
        "+001.5000": "1.50",
        "-0.00": "0.00",
        "-0.01": "-0.01",
        "999.99": "999.99",
        "1000": None,
        "1.005": None,
        ".5": None,
        "5.": None,
    },
    ColumnType("decimal", 2, 2): {"0.25": "0.25", "1": None},
    ColumnType("decimal", -1, None): {
        "9" * 38: "9" * 38,
        "9" * 39: None,
        "100.0": "100",
        "0.1": None,
    },
    ColumnType("decimal", 20, 12): {"1.000000000001": "1.000000000001"},
    ColumnType("date"): {
        " 2024-02-29 ": "2024-02-29",
        "1582-10-10": "1582-10-10",
        "2023-02-29": None,
        "0000-01-01": None,
        "2024-1-1": None,
    },
    ColumnType("time"): {"23:59:59 ": "23:59:59", "24:00:00": None, "1:00:00": None},
    ColumnType("datetime2"): {
        "0001-01-01 00:00:00": "0001-01-01 00:00:00.000000",
        "9999-12-31 23:59:59.9999999": "9999-12-31 23:59:59.999999",
        "2024-01-01 00:00:00.": None,
        "2024-02-30 00:00:00": None,
        "2024-01-01T00:00:00": None,
    },
    ColumnType("varchar", 1): {" long ": " long ", "": ""},
    ColumnType(None): {" 1 ": " 1 ", None: None},
}


@pytest.fixture
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return evaluate


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            names.pascal_case,
            {
                "SHIP_TO_ZIP": "ShipToZip",
                "A__B": "AB",
                "RowID": "Rowid",
                "é b": "É b",
                "": "",
            },
        ),
        (names.pascal_case, {"HistoryAsOfDate": "HistoryAsOfDate", "ß_x": "SSX"}),
        (names.capitalized, {"aB CD_E": "Ab cd_e", "": ""}),
        (names.escape_reserved, {"DATE": "DATE_R", "TIME": "TIME_R", "date": "date"}),
        (
            names.history_twin,
            {"T": "T_HIST", "T_REOCCUR": "T_HIST_REOCCUR", "TREOCCUR": "TREOCCUR_HIST"},
        ),
        (
            names.version_in_file_name,
            {
                "2024/v2 (3).xlsx": 23,
                "7/none.xlsx": None,
                "v99999999999": None,
                "v１": None,
            },
        ),
        (
            lambda name: names.accessor_name(name, names.pascal_case(name)),
            {"DATE_R": "Date", "CAR": "Car"},
        ),
        (
            lambda name: names.merged_stage_table_name(name, F.lit("NULL")),
            {"AB_REOCCUR": "AB_NULL", None: "_NULL"},
        ),
        (
            lambda text: names.or_default(text, "none"),
            {"": "none", None: "none", " ": " "},
        ),
        (
            lambda part: keys.composite_key(F.lit(1), part, F.lit("x")),
            {"a": "1-a-x", None: "1--x"},
        ),
        (keys.key_version, {"99-A-1": 99, "1234-A": 1234, "x": None}),
        (keys.covering_prefixes, {"1-A B_C-D": ["1", "1-A", "1-A B_C", "1-A B_C-D"]}),
        (
            lambda key: keys.in_prefix_range(key, "242-AB"),
            {
                "242-AB-T-001": True,
                "242-AB_HIST-T-001": False,
                "242-ABC-T-001": False,
                "243-AB-T-001": False,
            },
        ),
        (
            type_maps.catalog_contract_type,
            {
                "int identity": "Integer",
                "MONEY": "Float",
                "NCHAR": "Character",
                "SYSNAME": "SYSNAME",
                "bit": "BIT",
            },
        ),
        (
            type_maps.stage_contract_type,
            {
                "varchar(40)": ("String", 255, None, None),
                "VARCHAR(MAX)": ("String", -1, None, None),
                "NUMERIC(12,2)": ("NUMERIC", None, 30, 0),
                None: ("", None, None, None),
            },
        ),
        (
            # Synthetic base64 cases: padding, whitespace, non-zero trailing bits, truncation and a lone surrogate.
            lambda text: conversions.decode_utf8(conversions.decode_base64(text)),
            {
                "w6k=": "é",
                "Q Q\n==": "A",
                "QR==": "A",
                "": "",
                "QQ=": None,
                "Q===": None,
                "7aCA": None,
            },
        ),
        (
            lambda name: conversions.apply_conversion(
                F.lit(" ß1 "), name, conversions.STANDARD_CONVERSIONS
            ),
            {
                "No Rule": " ß1 ",
                "UpperCase": " SS1 ",
                "TrimSpaces": "ß1",
                "DigitsOnly": "1",
                "Other": None,
            },
        ),
    ],
)
def test_text_functions(apply, function, cases):
    assert apply(function, cases) == list(cases.values())


def test_zero_padding_does_not_truncate(apply):
    assert apply(keys.zero_padded, [7, 1234, -5, None], "int") == [
        "007",
        "1234",
        "-005",
        None,
    ]


@pytest.mark.parametrize("kind", CANONICAL_TEXT_CASES, ids=str)
def test_values_are_canonicalized_and_round_trip_through_typed_cells(apply, kind):
    cases = CANONICAL_TEXT_CASES[kind]
    spark_type = kind.spark_type()
    assert apply(lambda raw: canonical_text(raw, kind.spec()), cases) == list(
        cases.values()
    )

    parsers = {
        "string": str,
        "decimal": Decimal,
        "date": date.fromisoformat,
        "timestamp_ntz": datetime.fromisoformat,
    }
    parse = parsers.get(spark_type.split("(")[0], int)
    round_tripped = apply(
        lambda raw: cell_to_value(to_typed_cell(raw, kind.spec()), spark_type), cases
    )
    assert round_tripped == [
        None if text is None else parse(text) for text in cases.values()
    ]
    assert apply(lambda raw: to_typed_cell(raw, kind.spec()).isNull(), cases) == [
        text is None for text in cases.values()
    ]


def test_blank_numbers_are_empty_rather_than_invalid(apply):
    statuses = apply(
        lambda raw: value_status(raw, canonical_text(raw, ColumnType("int").spec())),
        ["1", "  ", "\t"],
    )
    assert statuses == ["valid", "empty", "invalid"]


def test_grouping_interleaved_fields_preserves_order_and_nulls(apply):
    pairs = [("B", "1"), None, ("A", None), (None, "stray"), ("B", "2"), ("A", "3")]
    fields = apply(
        occurrences.grouped_fields,
        [pairs, [], None],
        "array<struct<name: string, value: string>>",
    )
    assert fields == [[("B", ["1", "2"]), ("A", [None, "3"])], [], []]


def test_set_occurrence_past_end_pads_with_nulls(apply):
    updated = apply(
        lambda values: occurrences.set_occurrence(values, 3, F.lit(0)),
        [[], [1, 2, 3, 4]],
        "array<int>",
    )
    assert updated == [[None, None, 0], [1, 2, 0, 4]]
    with pytest.raises(ValueError):
        occurrences.set_occurrence(F.array(), 0, F.lit(0))


def test_occurrence_gaps_are_filled_with_nulls(apply):
    entries = [[(1,), (2,)], [(2,), (5,)], []]
    filled = apply(
        lambda column: occurrences.fill_occurrence_gaps(column)["occurrence"],
        entries,
        "array<struct<occurrence: int>>",
    )
    assert filled == [[1, 2], [None, 2, None, None, 5], []]


@pytest.mark.parametrize("width", [1, 49, 64, 65, 300])
def test_values_by_name_matches_linear_scan_for_wide_records(apply, width):
    pairs = [None, (None, "stray")] * 30 + [
        (f"F{n * 7 % width}", str(n) if n % 5 else None) for n in range(2 * width)
    ]
    field_names = [None, "", "absent", "F0", *(f"F{n}" for n in range(width + 60))]

    def extract_fields(column):
        return occurrences.values_by_name(column, F.lit(field_names))

    expected = [
        [pair[1] for pair in pairs if pair and name is not None and pair[0] == name]
        for name in field_names
    ]
    actual = apply(
        extract_fields,
        [pairs, pairs[:60], None],
        "array<struct<name: string, value: string>>",
    )
    assert actual == [expected, [[]] * len(field_names), [[]] * len(field_names)]
