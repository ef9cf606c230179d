import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from recordferry.operators.contracts import (
    Attribute,
    get_attributes,
    find_violations,
    with_defaults,
)
from recordferry.operators.frames import create_local_dataframe
from recordferry.plans.catalog.analysis import load_levels
from recordferry.plans.catalog.contract import (
    catalog_contract,
    export_schemas,
    render_item_schemas,
    write_contract,
)
from recordferry.plans.sales.queries import contract_defaults
from recordferry.sources.datasets import Dataset, Folder
from tests.support import assert_rows, make_order_line, table

NOW = datetime(2025, 1, 1)
UUID_PATTERN = re.compile("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def make_catalog_df(spark, *columns):
    """Build a catalog DataFrame from (database, table, name, type[, overrides]) tuples."""
    fields = ("database_name", "table_name", "column_name", "type_name")
    defaults = {"schema_name": "S", "temporal_type": "NON_TEMPORAL_TABLE"}
    rows = [
        defaults
        | {"ordinal_position": position}
        | dict(zip(fields, column))
        | dict(*column[4:])
        for position, column in enumerate(columns, 1)
    ]
    return table(spark, "catalog_columns", rows)


def test_find_violations_detects_all_violation_types(spark):
    attributes = [
        Attribute("i", 1, "id", "Integer", 4, key_position=1),
        Attribute("i", 2, "name", "String", length=4, precision=2, required=True),
        Attribute("i", 3, "price", "NUMERIC", precision=4, scale=2),
    ]
    rows = [
        (1, "📦📦", "1.50"),
        (2, None, "1.505"),
        (2, None, None),
        (3, "ab ", "100"),
        (4, "", " "),
    ]
    assert_rows(
        find_violations(
            create_local_dataframe(spark, rows, "id int, name string, price string"),
            attributes,
        ),
        [
            (2, "name", "missing", 2),
            (2, "price", "wrong_type", 1),
            (2, "", "duplicate_key", 2),
            (3, "name", "too_long", 1),
            (3, "price", "wrong_type", 1),
        ],
    )


def test_contract_without_constraints_has_no_violations(spark):
    assert (
        find_violations(spark.range(3), [Attribute("i", 1, "id", "Integer", 8)]).count()
        == 0
    )


def test_catalog_defaults_fill_missing_columns_and_optionally_nulls(spark):
    defaults = {
        ("n", "int"): "((7))",
        ("note", "nvarchar"): "(N'IT''S')",
        ("flag", "flag"): "((1))",
        ("made", "datetime2"): "(sysdatetime())",
        ("serial", "int"): "(NEXT VALUE FOR [S].[N])",
        ("plain", "date"): "None",
    }
    columns = [
        ("D", "T", *column, {"column_default": default})
        for column, default in defaults.items()
    ]
    attributes = get_attributes(catalog_contract(make_catalog_df(spark, *columns)), "T")
    df = create_local_dataframe(spark, [(20, None), (10, 3)], "id int, n int")
    for fill_nulls, expected_n in ((False, None), (True, 7)):
        result_df = with_defaults(df, attributes, ["id"], NOW, "run", fill_nulls)
        assert_rows(
            result_df,
            [(3, "IT'S", True, NOW, 1, None), (expected_n, "IT'S", True, NOW, 2, None)],
        )


def test_get_attributes_rejects_ambiguous_or_unknown_item(spark):
    contract_df = catalog_contract(
        make_catalog_df(
            spark,
            ("A", "T", "x", "int"),
            ("B", "T", "y", "int", {"ordinal_position": 1}),
        )
    )
    with pytest.raises(ValueError):
        get_attributes(contract_df, "T")
    with pytest.raises(KeyError):
        get_attributes(contract_df, "U")


def test_order_lines_get_sequential_keys_and_new_uuids(spark, any_size, tmp_path):
    rows = [make_order_line(i * 7, 1, 1, quantity=5) for i in range(50)] * 2 + [
        make_order_line(0, 1, 2, unit_price=Decimal(2))
    ]
    table(spark, "trade_order_lines", rows).write.parquet(
        f"{tmp_path}/trade_order_lines.parquet"
    )
    first_df = contract_defaults(spark, tmp_path)
    second_df = contract_defaults(spark, tmp_path)
    expected = [(i * 7, i + 1, 5, 0, 0, None, True, NOW) for i in range(1, 50)]
    assert_rows(first_df.drop("rowguid"), [(0, 1, 1, 0, 2, None, True, NOW), *expected])
    uuids = {
        row.rowguid for df in (first_df, first_df, second_df) for row in df.collect()
    }
    assert len(uuids) == 100
    assert all(map(UUID_PATTERN.fullmatch, uuids))


def test_rerun_overwrites_only_selected_datastores(spark, tmp_path):
    target = Dataset(spark, tmp_path)
    write_contract(
        make_catalog_df(spark, *[(name, "T", "old", "int") for name in "ABC"]), target
    )
    updated_df = make_catalog_df(
        spark, ("A", "T", "new", "int"), ("B", "T", "new", "int")
    )
    stored_df = write_contract(updated_df, target, ["A", "C"])
    assert_rows(
        stored_df.select("datastore", "attribute"), [("A", "new"), ("B", "old")]
    )


def test_exports_one_schema_file_per_datastore_with_header_and_footer(
    spark, any_size, tmp_path
):
    overrides = {
        "column_length": 4,
        "column_scale": 0,
        "is_nullable": "NO ",
        "column_default": "",
    }
    catalog_df = make_catalog_df(
        spark,
        ("A", "Z", "id ", "int", overrides),
        ("A", "Y", "b", "xml"),
        ("B", "Y", "c", "bit"),
    )
    output_dir = Path(
        export_schemas(
            render_item_schemas(catalog_contract(catalog_df)), Folder(spark, tmp_path)
        )
    )
    (part_file,) = (output_dir / "datastore=A").glob("part-*")
    assert len(list(output_dir.glob("*/part-*"))) == 2
    assert part_file.read_text().splitlines() == [
        "BEGIN",
        "datastore A",
        'item Y {"Schema": "S"}',
        "b XML",
        "end_item",
        'item Z {"Schema": "S"}',
        'id Integer (4) SCALE 0 {"Req": True}',
        "end_item",
        "end_datastore",
        "END",
    ]


def test_load_levels_with_shared_key_names_self_references_and_cycles(spark, any_size):
    # Table name -> (key columns, non-key columns).
    tables = {
        "A": ("k", ""),
        "B": ("kj", ""),
        "C": ("c", "kj"),
        "D": ("d", "dc"),
        "P": ("p", "p"),
        "Q": ("p", "p"),
    }
    tables |= {"R": ("", "pk")}
    columns = [
        ("D", name, column, type_name)
        for name, groups in tables.items()
        for group, type_name in zip(groups, ("int Identity ", "int"))
        for column in group
    ]
    assert_rows(
        load_levels(make_catalog_df(spark, *columns)).drop(
            "database_name", "schema_name"
        ),
        [
            ("A", 0, 0),
            ("B", 0, 0),
            ("C", 2, 1),
            ("D", 1, 2),
            ("P", 1, None),
            ("Q", 1, None),
            ("R", 4, None),
        ],
    )


@pytest.mark.parametrize(
    "declared, actual_type, fitting, misfitting",
    [
        (("FLOAT", 8, 15), "double", [1.5, 1e300], []),
        (("REAL",), "string", ["1.5", " -2e3 "], ["1,5", "1d"]),
        (("Float", 21, 19, 4), "string", ["1.5"], ["1.00001"]),
        (("Boolean",), "string", ["true", "0"], ["maybe"]),
        (("Guid",), "string", ["0000000A-0000-0000-0000-00000000000b"], ["zz"]),
        (("Integer", 1), "smallint", [0, 255], [300, -1]),
        (("Integer", 8), "double", [17.0, 0.0, 1e12], [0.5, 1e-30, float("nan")]),
        (("DATE",), "timestamp_ntz", [NOW], [NOW.replace(hour=1)]),
    ],
)
def test_values_are_validated_against_declared_type(
    spark, declared, actual_type, fitting, misfitting
):
    df = create_local_dataframe(
        spark, enumerate([*misfitting, *fitting, None]), f"id int, value {actual_type}"
    )
    attributes = [
        Attribute("T", 1, "id", "Integer", 4, key_position=1),
        Attribute("T", 2, "value", *declared),
    ]
    assert_rows(
        find_violations(df, attributes),
        [(n, "value", "wrong_type", 1) for n in range(len(misfitting))],
    )


@pytest.mark.parametrize(
    "seed, step, filled",
    [(1, 1, [3, 4]), (10, 5, [10, 15]), (0, 3, [3, 6]), (9, -1, [1, 0])],
)
def test_identity_resumes_after_existing_keys_and_float_defaults_are_not_truncated(
    spark, seed, step, filled
):
    df = create_local_dataframe(
        spark, [("a", 2), ("b", None), ("c", None)], "name string, id int"
    )
    attributes = [
        Attribute("T", 1, "name", "String"),
        Attribute("T", 2, "id", "Integer", 4, identity_seed=seed, identity_step=step),
        Attribute("T", 3, "share", "FLOAT", 8, 15, default_value="((0.5))"),
    ]
    result_df = with_defaults(df, attributes, ["name"], NOW, "run", fill_nulls=True)
    assert_rows(result_df, zip("abc", [2, *filled], [0.5] * 3))
