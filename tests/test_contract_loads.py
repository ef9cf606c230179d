from datetime import datetime

import pytest

from recordferry.cli import main
from recordferry.operators.contract_loads import load_with_contract, build_trees
from recordferry.operators.contracts import CONTRACT_SCHEMA, Attribute, find_violations
from recordferry.operators.frames import create_local_dataframe
from recordferry.sources.datasets import Dataset
from tests.support import assert_rows

NOW = datetime(2025, 1, 1)


def key(item, **kwargs):
    return Attribute(
        item, 1, "id", "Integer", 4, required=True, key_position=1, **kwargs
    )


def link(item, parent, ordinal=2, name="up"):
    return Attribute(
        item, ordinal, name, "Integer", 4, parent_item=parent, parent_attribute="id"
    )


@pytest.fixture
def load(spark, tmp_path):
    def run_load(attributes, run_id="run", **tables):
        return load_with_contract(
            tables,
            create_local_dataframe(spark, attributes, CONTRACT_SCHEMA),
            tmp_path,
            NOW,
            run_id,
            2,
        )

    return run_load


def test_blank_values_are_missing_except_in_string_columns(spark, load):
    df = create_local_dataframe(
        spark,
        [("", "a"), (" ", "b"), ("x", "c"), ("y", "d"), (" 1", "")],
        "id string, name string",
    )
    attributes = [key("T"), Attribute("T", 2, "name", "String", required=True)]
    expected_violations = [
        ("", "missing"),
        (" ", "missing"),
        ("x", "wrong_type"),
        ("y", "wrong_type"),
    ]
    assert_rows(
        find_violations(df, attributes).select("id", "violation"), expected_violations
    )
    result = load(attributes, T=df)
    assert_rows(result.quarantine["T"].drop("name"), expected_violations)
    assert_rows(result.documents["T"], [(1, "")])


def test_quarantines_only_rows_that_need_an_invalid_default(spark, load):
    df = create_local_dataframe(
        spark, [(1, NOW), (2, None)], "id int, made timestamp_ntz"
    )
    attributes = [
        key("T"),
        Attribute("T", 2, "made", "Datetime", default_value="(getutcdate())"),
    ]
    result = load(attributes, T=df)
    assert_rows(result.documents["T"], [(1, NOW)])
    assert_rows(result.quarantine["T"], [(2, None, "wrong_type")])
    assert load(attributes, T=df.drop("made")).quarantine["T"].count() == 2


def test_loads_parent_with_two_child_tables_and_conflicting_columns(
    spark, any_size, load
):
    conflicting_columns = (
        "7 AS page",
        "map(1, 2) AS count",
        "'mine' AS _outcome",
        "0 AS `a.b`",
        "0 AS _key",
    )
    customers_df = spark.sql("VALUES ('01'), ('2'), ('02') AS t(id)").selectExpr(
        "*", *conflicting_columns
    )
    children_df = spark.sql(
        "VALUES (1, '1'), (2, '+1'), (3, '1'), (4, '2') AS t(id, up)"
    ).selectExpr("*", *conflicting_columns)
    attributes = [
        key("customer"),
        Attribute("customer", 2, "guid", "Guid", default_value="NEWID()"),
    ]
    attributes += [
        attribute
        for item in ("order", "invoice")
        for attribute in (key(item), link(item, "customer"))
    ]
    result = load(
        attributes,
        customer=customers_df,
        order=children_df,
        invoice=children_df.filter("id != 2"),
    )
    assert_rows(
        result.rows("customer").select("row.id", "row.page", "row._outcome"),
        [(1, 7, "mine")],
    )
    assert_rows(
        result.rows("order").select("row.id", "row.up", "page"),
        [(1, 1, 0), (2, 1, 0), (3, 1, 1)],
    )
    assert_rows(result.rows("invoice").select("row.id", "page"), [(1, 0), (3, 0)])
    assert_rows(
        result.quarantine["customer"].select("id", "__outcome"),
        [("2", "duplicate_key"), ("02", "duplicate_key")],
    )
    assert_rows(
        result.quarantine["order"].select("up", "_outcome", "__outcome"),
        [("2", "mine", "orphan")],
    )


def test_shared_sequence_values_are_unique_across_tables_and_loads(spark, load):
    attributes = [
        key("A", default_value="(NEXT VALUE FOR [S].[Serial])"),
        key("B", default_value="next value for serial"),
    ]
    tables = {
        "A": spark.sql("VALUES ('x'), ('y') AS t(name)"),
        "B": spark.sql("VALUES (NULL, 'z'), (10, 'w') AS t(id, name)"),
    }
    for run_id, expected_a_ids, expected_b_id in [
        ("one", [1, 2], 11),
        ("two", [12, 13], 14),
        ("one", [1, 2], 11),
    ]:
        documents = load(attributes, run_id, **tables).documents
        assert_rows(documents["A"], zip(expected_a_ids, "xy"))
        assert_rows(documents["B"], [(expected_b_id, "z"), (10, "w")])


@pytest.mark.parametrize(
    "links",
    [
        [link("B", "absent")],
        [link("A", "B"), link("B", "A")],
        [link("B", "B")],
        [link("C", "A"), link("C", "B", 3, "other")],
    ],
)
def test_hierarchy_must_be_a_forest(links):
    with pytest.raises(ValueError, match="one parent"):
        build_trees(
            {
                item: [
                    key(item),
                    *[attribute for attribute in links if attribute.item == item],
                ]
                for item in "ABC"
            }
        )


def test_cli_infers_contract_then_nests_and_unnests_tables(spark, tmp_path):
    spark.range(3).selectExpr("id + 100 AS shop_id").write.parquet(
        f"{tmp_path}/shop.parquet"
    )
    sales_df = spark.range(20).selectExpr(
        "id AS sale_id", "IF(id = 0, 999, id % 2 + 100) AS shop_id"
    )
    sales_df.write.parquet(f"{tmp_path}/sale.parquet")
    contract_args = f"--items shop sale --contract {tmp_path}/contract"
    nested_dir = f"{tmp_path}/nested"
    for command in (
        "discover-keys",
        "discover-parents",
        f"nest-tables --page-size 4 --output {nested_dir}",
    ):
        main(f"{command} --input {tmp_path} {contract_args}".split())
    main(
        f"unnest-table {contract_args} --tables {nested_dir} --table sale --output {tmp_path}/flat".split()
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/flat"), sales_df.filter("sale_id > 0"))
    assert_rows(
        Dataset(spark, f"{nested_dir}/quarantine/sale").read(), [(0, 999, "orphan")]
    )
