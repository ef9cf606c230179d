"""Tests for unique key and foreign key discovery against brute-force reference results."""

import random
from datetime import datetime
from itertools import combinations
from pathlib import Path

import duckdb
import pytest

from recordferry.operators import unique_keys
from recordferry.operators.contract_loads import load_with_contract
from recordferry.operators.contracts import CONTRACT_SCHEMA, Attribute
from recordferry.operators.frames import create_local_dataframe
from recordferry.operators.inclusions import find_inclusion_dependencies
from recordferry.operators.proposals import propose_keys, propose_parents
from recordferry.operators.unique_keys import (
    WHOLE_TABLE,
    DuplicateCandidates,
    minimal_keys,
)
from recordferry.plans.contracts.queries import TRADE_TABLES, discover_table_keys
from recordferry.sources.datasets import Dataset
from tests.support import assert_rows


@pytest.fixture
def with_cores(monkeypatch):
    monkeypatch.setattr(unique_keys, "PLANNING_ROWS", 500)


def brute_force_keys(rows, column_names):
    rows, keys = set(rows), []
    non_null_columns = [
        column
        for column in range(len(column_names))
        if rows and all(row[column] is not None for row in rows)
    ]
    candidates = [(column,) for column in non_null_columns]
    while candidates:
        candidates = [
            columns
            for columns in candidates
            if not any(set(key) <= set(columns) for key in keys)
        ]
        keys += [
            columns
            for columns in candidates
            if len({tuple(row[c] for c in columns) for row in rows}) == len(rows)
        ]
        candidates = [
            (*columns, column)
            for columns in candidates
            for column in non_null_columns
            if column > columns[-1]
        ]
    return [tuple(column_names[column] for column in key) for key in keys]


@pytest.mark.parametrize("seed, sets_per_pass", [(1, 32), (2, 32), (3, 6)])
def test_keys_match_brute_force(spark, seed, sets_per_pass):
    rng = random.Random(seed)
    column_names = "abcdefghi"
    rows = [
        tuple(
            rng.randrange(cardinality) for cardinality in (1, 2, 3, 3, 4, 6, 9, 14, 30)
        )
        for _ in range(40)
    ]
    df = create_local_dataframe(
        spark, rows + rows[:1] * 20, ", ".join(f"{name} int" for name in column_names)
    ).repartition(3)
    expected = brute_force_keys(rows, column_names)
    assert len(set(map(len, expected))) > 1
    assert minimal_keys(df, sets_per_pass) == expected


def test_finds_large_composite_key_in_wide_table(spark, large_inputs, with_cores):
    bit_exprs = [f"shiftright(id, {n}) & 1 AS bit{n}" for n in range(9)]
    df = spark.range(512).selectExpr(
        *[f"0 AS constant{n}" for n in range(62)], *bit_exprs
    )
    assert minimal_keys(df) == [tuple(f"bit{n}" for n in range(9))]


def test_keys_with_high_cardinality_column_match_brute_force(spark, with_cores):
    rng, column_names = random.Random(4), "abcdefg"
    rows = [
        tuple(rng.randrange(cardinality) for cardinality in (4, 5, 6, 7, 8, 300, 9000))
        for _ in range(900)
    ]
    df = create_local_dataframe(
        spark, rows, ", ".join(f"{name} int" for name in column_names)
    ).repartition(3)
    assert minimal_keys(df) == brute_force_keys(rows, column_names)


def test_column_sets_are_checked_only_on_rows_duplicated_in_shared_columns(
    spark, any_size, with_cores
):
    low_cardinality_exprs = [f"id % {n + 1} AS c{n}" for n in (1, 2, 3)]
    df = spark.range(1000).selectExpr(
        "id % 990 AS c0", *low_cardinality_exprs, "id AS serial"
    )
    candidates = DuplicateCandidates(df, 1000, range(4))
    column_sets = [frozenset([0, column]) for column in (1, 2, 3)]
    candidates.prepare(column_sets, limit=8)
    expected = [(serial, [0, 1, 2]) for serial in (*range(10), *range(990, 1000))]
    assert (
        sorted(
            map(
                tuple,
                candidates.rows_for(column_sets).select("serial", "trials").collect(),
            )
        )
        == expected
    )
    assert candidates.rows_for([frozenset([1, 2])]).count() == 1000


def test_duplicate_candidates_are_not_materialized_for_correlated_columns(
    spark, with_cores
):
    correlated_exprs = ["id % 100 AS c0", "id % 100 AS c1"]
    df = spark.range(1000).selectExpr(
        *correlated_exprs, *[f"id % {n} AS c{n}" for n in (2, 3, 4)], "id AS serial"
    )
    candidates = DuplicateCandidates(df, 1000, range(5))
    candidates.prepare([frozenset([0, 1, column]) for column in (2, 3, 4)], limit=8)
    assert candidates.counts == {WHOLE_TABLE: 1000}


def test_key_discovery_equality_semantics(spark):
    pairs = {
        "`upper.case`": ("'a'", "'A'"),
        "padded": ("'a'", "'a '"),
        "composed": ("'é'", "'é'"),
        "holes": ("array(1, NULL)", "array(NULL, 1)"),
        "serial": ("map(1, 1)", "map(1, 2)"),
        "nan": ("double('NaN')", "double('NaN')"),
        "zero": ("0D", "double('-0.0')"),
        "reordered": ("map(1, 1, 2, 2)", "map(2, 2, 1, 1)"),
        "with_null": ("1", "NULL"),
    }
    df = spark.range(2).selectExpr(
        *[
            f"IF(id = 0, {first}, {second}) AS {name}"
            for name, (first, second) in pairs.items()
        ]
    )
    assert minimal_keys(df) == [(name,) for name in df.columns[:5]]


def test_propose_keys_replaces_existing_key_and_reports_keyless_tables(spark, tmp_path):
    contract = Dataset(spark, tmp_path)
    existing_attributes = [
        Attribute("T", 1, "c", "Integer", 2, key_position=1),
        Attribute("other", 1, "id", "Guid", key_position=1),
    ]
    contract.replace(
        create_local_dataframe(spark, existing_attributes, CONTRACT_SCHEMA)
        .selectExpr("*", "'D' AS datastore")
        .drop("parent_item")
    )
    df = spark.sql("VALUES (1, 1, 1), (1, 2, 2), (2, 1, 2) AS t(a, b, c)")
    tables = {
        "T": df,
        "empty": df.limit(0),
        "nulls": spark.sql("VALUES (1, 1), (1, NULL)"),
        "single": df.limit(1),
    }
    keys_df, keyless_tables = propose_keys(tables, contract)
    assert keyless_tables == ["empty", "nulls"]
    composite_keys = [
        ("T", ",".join(pair), 2, pair == ("a", "b")) for pair in combinations("abc", 2)
    ]
    assert_rows(
        keys_df, composite_keys + [("single", name, 1, name == "a") for name in "abc"]
    )
    assert_rows(
        contract.read()
        .filter("item IN ('T', 'other')")
        .select("attribute", "ordinal", "data_type", "key_position", "datastore"),
        [
            ("c", 1, "Integer", None, "D"),
            ("a", 2, "", 1, None),
            ("b", 3, "", 2, None),
            ("id", 1, "Guid", 1, "D"),
        ],
    )


def test_sample_table_keys_match_brute_force(spark, data_root):
    data_dir = Path(data_root, "sf0.001")
    expected = []
    for name in (*TRADE_TABLES, "catalog_columns", "lineitem"):
        table = duckdb.read_parquet(str(data_dir / f"{name}.parquet"))
        keys = brute_force_keys(table.fetchall(), table.columns)
        expected += [(name, ",".join(key), len(key), key == keys[0]) for key in keys]
    assert_rows(discover_table_keys(spark, str(data_dir)), expected)


@pytest.mark.parametrize("share", [0.5, 0.9, 1])
def test_inclusion_dependencies_match_brute_force(spark, large_inputs, share):
    rng = random.Random(0)
    columns = {
        ("P", "id", "tinyint"): list(range(10)),
        ("P", "code", "string"): list("0123456789"),
        ("P", "gappy", "int"): [None, *range(9)],
        ("P", "ratio", "double"): [float(n) for n in range(10)],
        ("C", "id", "bigint"): list(range(1, 31)),
        ("C", "p.id", "int"): [1] * 27 + [77] * 3,
        ("C", "loose", "smallint"): [rng.choice([None, *range(16)]) for _ in range(30)],
        ("C", "code", "string"): [
            rng.choice(["1", "2", "2", "2 ", None]) for _ in range(30)
        ],
        ("C", "void", "int"): [None] * 30,
    }
    tables, expected = {}, []
    for table in "PC":
        table_columns = {
            f"`{name}` {data_type}": values
            for (table_name, name, data_type), values in columns.items()
            if table_name == table
        }
        tables[table] = create_local_dataframe(
            spark, zip(*table_columns.values()), ", ".join(table_columns)
        )
    eligible_columns = {
        column[:2]: values
        for column, values in columns.items()
        if column[2] != "double"
    }
    for parent, keys in eligible_columns.items():
        for child, values in eligible_columns.items():
            non_null_count = len(values) - values.count(None)
            matched = [value for value in values if value in keys]
            if (
                child != parent
                and len(set(keys) - {None}) == len(keys)
                and matched
                and len(matched) / non_null_count >= share
            ):
                expected.append(
                    (
                        *child,
                        *parent,
                        non_null_count,
                        non_null_count - len(matched),
                        len(set(matched)),
                        len(keys),
                    )
                )
    tables |= {
        "empty": tables["P"].limit(0),
        "untyped": spark.sql("SELECT true AS flag"),
    }
    assert_rows(find_inclusion_dependencies(tables, share), expected)


def test_propose_parents_writes_loadable_contract_and_excludes_cycles(spark, tmp_path):
    contract = Dataset(spark, tmp_path / "contract")
    tables = {
        "left": spark.range(10).selectExpr("id AS twin"),
        "right": spark.range(10).selectExpr("id AS twin"),
        "shop": spark.range(2).selectExpr("concat('s', id) AS shop"),
        "sale": spark.range(20).selectExpr(
            "IF(id < 2, -1, 3) AS twin",
            "IF(id < 1, 'gone', 's1') AS shop",
            "id + 50 AS n",
        ),
        "note": spark.range(2).selectExpr("4 AS twin"),
    }
    propose_keys(tables, contract)
    relationships_df, cyclic_tables = propose_parents(tables, contract)
    assert cyclic_tables == ["left", "right"]
    proposed = [
        ("left", "right"),
        ("right", "left"),
        ("sale", "shop"),
        ("note", "left"),
    ]
    assert_rows(
        relationships_df.filter("is_proposed").select("child_table", "parent_table"),
        proposed,
    )
    assert_rows(contract.read().select("item", "parent_item").dropna(), proposed[2:])

    load = load_with_contract(
        tables, contract.read(), tmp_path / "loaded", datetime(2025, 1, 1), "run"
    )
    assert_rows(load.rows("sale").select("row.*"), tables["sale"].filter("n > 50"))
    assert_rows(load.quarantine["sale"], [(-1, "gone", 50, "orphan")])

    propose_parents(
        {item: tables[item] for item in ("shop", "sale")}, contract, share=1
    )
    assert_rows(
        contract.read().select("item", "parent_item").dropna(), [("note", "left")]
    )
    assert_rows(
        contract.read()
        .filter("item = 'sale'")
        .select("attribute", "key_position")
        .dropna(),
        [("n", 1)],
    )
