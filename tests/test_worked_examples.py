"""Query tests on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recordferry.cli import main
from recordferry.plans.catalog import queries as catalog
from recordferry.plans.dictionary import queries as dictionary
from recordferry.plans.dictionary import step_queries as steps
from recordferry.plans.records import queries as records
from recordferry.plans.sales import queries as sales
from recordferry.plans.sales.order_book import contract_load
from recordferry.sources.datasets import Dataset
from tests.support import (
    assert_rows,
    make_change_row,
    make_dictionary_row,
    make_input_tables,
    make_order_line,
    order,
)

RULES = [
    {
        "conversion_rule": "UP",
        "function_name": "Upper",
        "rule_description": " as is ",
        "is_active": True,
    },
    {"conversion_rule": "OLD", "is_active": False},
    {"conversion_rule": "NEW"},
]


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables to Parquet and returns a query runner."""

    def write_tables(**rows_by_table):
        for name, df in make_input_tables(spark, **rows_by_table).items():
            if name in (
                *rows_by_table,
                "conversion_rules",
                "type_overrides",
                "stage_tables",
            ):
                pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return lambda query: query(spark, str(tmp_path))

    return write_tables


def make_history_dictionary_row(name, **overrides):
    return make_dictionary_row(
        name, "T_HIST", **{"file_source": "F_HIST", "is_history_table": "Y"} | overrides
    )


def test_merges_stage_tables_and_reports_conversion_rules(given):
    run_query = given(
        conversion_rules=RULES,
        data_dictionary=[
            make_dictionary_row(
                "A", legacy_easy_data_type="int", translation_rule="UP"
            ),
            make_dictionary_row(
                "A",
                "T_REOCCUR",
                legacy_easy_data_type="varchar(5)",
                translation_rule="UP",
                is_base64=1,
            ),
            make_dictionary_row("B", record_type_translated="X", translation_rule="up"),
            make_dictionary_row("F_RECORD-KEY"),
            make_dictionary_row("Distributed_KEY"),
        ],
    )
    assert_rows(
        run_query(dictionary.publish_stage_single_table),
        [
            (
                "PROD",
                "242-F-T_NULL-A",
                "F",
                "Legacy",
                "NULL",
                "T_NULL",
                "A",
                "VARCHAR(5)",
                1,
                1,
            ),
            ("PROD", "242-F-T_X-B", "F", "Legacy", "X", "T_X", "B", None, 1, None),
        ],
    )
    assert_rows(
        run_query(dictionary.publish_conversion_rules),
        [
            ("PROD", "UP", "Upper", " as is ", 1),
            ("PROD", "OLD", None, None, 0),
            ("PROD", "NEW", None, None, None),
        ],
    )
    unused_rules = [(code, "inactive", None, 0, 0) for code in ("OLD", "NEW")]
    used_rules = [("UP", "active", "Upper", 2, 1), ("up", "unknown", None, 1, 1)]
    assert_rows(run_query(dictionary.conversion_rule_usage), used_rules + unused_rules)


def test_builds_model_tables_and_field_routing_map(given):
    header_attrs = {"record_type": "H", "has_history_group": "Y"}
    run_query = given(
        stage_tables=[{"table_id": 1, "table_name": "T_HDR"}],
        data_dictionary=[
            make_dictionary_row("A", "T_HDR", sequence_number=2, **header_attrs),
            make_dictionary_row("F_TAG", "T_HDR", sequence_number=10, record_type="H"),
            make_dictionary_row("N", "T_HDR_REOCCUR", **header_attrs),
            make_dictionary_row("B", "U"),
            make_dictionary_row("LOST", "V_REOCCUR"),
        ],
    )
    assert_rows(
        run_query(dictionary.record_model_tables),
        [
            ("F", "T_HDR", "THdr", "tHdr", "H", "Y", "Y", "Y", "N"),
            ("F", "U", "U", "u", "No Rectype", "N", "N", "Y", "N"),
        ],
    )
    assert_rows(
        run_query(steps.table_feature_flags),
        [("F", "T_HDR", "Y", "Y", "N"), ("F", "U", "N", "Y", "N")],
    )
    boundaries_df = run_query(steps.table_boundaries).select(
        "table_name", "first_row_key"
    )
    assert_rows(boundaries_df, [("T_HDR", "242-F-T_HDR-002"), ("U", "242-F-U-001")])
    assert_rows(
        run_query(dictionary.field_routing_map).drop("file_source"),
        [
            *[("H", name, "T_HDR", False) for name in ("A", "F_TAG")],
            *[("H.HIST", name, "T_HDR_HIST", False) for name in ("A", "F_TAG")],
            ("H", "N", "T_HDR_REOCCUR", True),
            ("H.HIST", "N", "T_HDR_HIST_REOCCUR", True),
            ("", "B", "U", False),
        ],
    )


def test_partition_flags_propagate_within_raw_record_type_or_file(given):
    run_query = given(
        data_dictionary=[
            make_dictionary_row("A"),
            make_dictionary_row("N", "T_REOCCUR"),
            make_dictionary_row("B", "U", record_type="", is_memory_optimized=1),
            make_dictionary_row("C", "U", record_type=""),
            make_dictionary_row(
                "OTHER", "U_REOCCUR", record_type="", source_environment="OTHER"
            ),
            make_dictionary_row("LATER", version_number=243),
        ]
    )
    flags_df = run_query(steps.partition_flags).drop(
        "version_number", "file_source", "table_name"
    )
    expected = {"A": "YNY", "N": "YNY", "B": "NYY", "C": "NYY", "LATER": "NNN"}
    assert_rows(flags_df, [(name, *flags) for name, flags in expected.items()])


def test_batch_ordinal_resets_every_100_rows_and_per_version(given):
    run_query = given(
        data_dictionary=[make_dictionary_row(f"C{n:03}") for n in range(102)] * 2
        + [make_dictionary_row("Z", version_number=243)]
    )
    assert_rows(
        run_query(steps.batch_ordinal)
        .filter("position NOT BETWEEN 2 AND 99")
        .drop("version_number"),
        [
            ("242-F-T-C000", 1, "0"),
            ("242-F-T-C099", 100, "99"),
            ("242-F-T-C100", 101, "0"),
            ("242-F-T-C101", 102, "1"),
            ("243-F-T-Z", 1, "0"),
        ],
    )


def test_composite_row_keys_match_published_keys(given):
    run_query = given(
        data_dictionary=[
            make_dictionary_row("A"),
            make_dictionary_row("B", sequence_number=2, source_environment="OTHER"),
        ]
    )
    for query in (steps.composite_row_key, dictionary.publish_dw_entities):
        assert_rows(
            run_query(query).select("partition_key", "row_key"),
            [("PROD", "242-F-T-001")],
        )


def test_preview_selects_two_non_history_candidates_and_one_history_candidate(given):
    non_history_rows = [
        make_dictionary_row("A", file_source=file, is_current=file != "A")
        for file in "ABC"
    ]
    history_rows = [
        make_history_dictionary_row("A", file_source=file, is_current=True)
        for file in ("B_HIST", "C_HIST")
    ]
    old_version_row = make_history_dictionary_row(
        "A", file_source="B_HIST", record_type="", is_current=False, version_number=99
    )
    stage_tables = [
        {"table_id": 1, "table_name": "T", "rectype_columns": ["KIND", "FORM"]}
    ]
    run_query = given(
        data_dictionary=[*non_history_rows, *history_rows, old_version_row],
        stage_tables=stage_tables,
    )
    assert_rows(
        run_query(dictionary.preview_top_n),
        [
            ("N", "PROD", "B", "FORM", 1),
            ("N", "PROD", "B", "KIND", 1),
            ("Y", "PROD", "B_HIST", "RECTYPE", 1),
        ],
    )


def test_reports_missing_columns_and_type_mismatches_in_history_tables(given):
    base_rows = [
        make_dictionary_row(name, has_history_group="Y")
        for name in ("SAME", "RETYPED", "ABSENT", "BLANK")
    ]
    history_rows = [
        make_history_dictionary_row("SAME", sql_type="VARCHAR"),
        make_history_dictionary_row("RETYPED", column_length=9),
        make_history_dictionary_row("BLANK", record_type=""),
    ]
    gaps_df = given(
        data_dictionary=[*base_rows, *history_rows, make_dictionary_row("UNKEPT")]
    )(dictionary.history_twin_gaps)
    expected = [
        ("RETYPED", "type_differs"),
        ("ABSENT", "no_counterpart"),
        ("BLANK", "no_counterpart"),
    ]
    assert_rows(gaps_df.select("column_name", "problem"), expected)


def test_tracks_schema_evolution_across_dictionary_versions(given):
    types_by_column = {
        "STAYS": ["int", "INT", "int"],
        "GROWS": ["int", "int", "bigint"],
        "RETURNS": ["date", None, "date"],
    }
    types_by_column["BRIEF"] = [None, "time", None]
    rows = [
        make_dictionary_row(name, version_number=version, sql_type=sql_type)
        for name, sql_types in types_by_column.items()
        for version, sql_type in zip((99, 242, 243), sql_types)
        if sql_type
    ]
    run_query = given(data_dictionary=[*rows, rows[-1]])
    assert_rows(
        run_query(dictionary.dictionary_version_diff).drop("file_source", "table_name"),
        [
            (99, 242, "RETURNS", "removed", "date", None, None),
            (99, 242, "BRIEF", "added", None, "time", None),
            (242, 243, "RETURNS", "added", None, "date", None),
            (242, 243, "BRIEF", "removed", "time", None, None),
            (242, 243, "GROWS", "changed", "int", "bigint", "sql_type"),
        ],
    )
    closed_intervals = [("GROWS", 99, 242), ("RETURNS", 99, 99), ("BRIEF", 242, 242)]
    open_intervals = [("STAYS", 99, 243), ("GROWS", 243, 243), ("RETURNS", 243, 243)]
    assert_rows(
        run_query(dictionary.dictionary_column_lifetimes).select(
            "column_name", "first_version", "last_version", "is_open"
        ),
        [(*interval, False) for interval in closed_intervals]
        + [(*interval, True) for interval in open_intervals],
    )
    merged_df = run_query(dictionary.append_missing).select(
        "column_name", "version_number"
    )
    assert_rows(
        merged_df,
        [
            ("STAYS", 243),
            ("GROWS", 243),
            ("RETURNS", 243),
            ("BRIEF", 242),
            ("BRIEF", 242),
        ],
    )


def test_reports_field_changes_and_audit_counts_for_out_of_order_feed(given):
    late_change = make_change_row(2, 1, ("A", "old"), ("N", "1"), ("N", "2"))
    run_query = given(
        legacy_records=[
            make_change_row(1, 1, ("A", ""), ("N", "1"), modification_count=4),
            late_change,
            late_change,
            make_change_row(
                3, 1, ("A", "ignored"), modification_count=4, source_deleted=True
            ),
            make_change_row(4, 2, ("A", "only image")),
        ]
    )
    assert_rows(
        run_query(records.record_field_changes).select(
            "change_id", "field_name", "occurrence", "old_value", "new_value"
        ),
        [
            (1, "A", 1, "old", ""),
            (1, "N", 2, "2", None),
            (3, "A", 1, "", None),
            (3, "N", 1, "1", None),
        ],
    )
    assert_rows(run_query(records.record_feed_audit), [("F", 5, 4, 2, 1, 1, 1, 2)])


def test_field_profiles_and_inferred_types(given):
    numeric_pairs = [
        ("N", value) for value in ["7"] * 4 + ["40000"] * 4 + [" 1 ", "x", None]
    ]
    other_pairs = [("D", "2024-02-29"), ("D", "2023-02-29"), ("E", None)]
    run_query = given(
        legacy_records=[
            make_change_row(1, 1, *numeric_pairs, *other_pairs),
            make_change_row(2, 2, ("N", "")),
        ]
    )
    assert_rows(
        run_query(records.record_field_profile).drop("file_source"),
        [
            ("N", 2, 12, 1, 11, 5, 5, "40000"),
            ("D", 1, 2, 0, 2, 2, 10, "2023-02-29"),
            ("E", 1, 1, 1, 1, 0, None, None),
        ],
    )
    assert_rows(
        run_query(records.infer_field_types),
        [("F", "N", 10, "int", 9), ("F", "D", 2, "varchar", 2)],
    )


def test_resolves_bill_to_roots_and_reports_orphans(given):
    bill_to_by_customer = {1: 1, 2: 1, 3: 2, 4: 99, 5: 6, 6: 5, 7: 5}
    customers = [
        {
            "customer_id": customer_id,
            "bill_to_customer_id": bill_to_id,
            "customer_category_id": 1,
            "delivery_city_id": 1,
        }
        for customer_id, bill_to_id in bill_to_by_customer.items()
    ]
    customers[0] |= {"customer_category_id": None, "delivery_city_id": 9}
    run_query = given(
        trade_customers=customers,
        customer_categories=[{"customer_category_id": 1}],
        cities=[{"city_id": 1}],
        trade_orders=[order(10, 88, 1), order(10, 1, 2), order(11, 88, 1)],
        trade_order_lines=[make_order_line(20, 11, 1), make_order_line(21, 12, 1)],
    )
    cyclic_rows = [(customer_id, None, None, None) for customer_id in (5, 6, 7)]
    assert_rows(
        run_query(sales.bill_to_roots),
        [(1, 1, 0, 3), (2, 1, 1, 3), (3, 1, 2, 3), (4, 4, 0, 1), *cyclic_rows],
    )
    assert_rows(
        run_query(sales.hierarchy_orphans),
        [
            ("customer_category", 1, None),
            ("customer_city", 1, 9),
            ("order_customer", 11, 88),
            ("line_order", 21, 12),
        ],
    )


def test_detects_schema_drift_between_catalog_and_dictionary(given):
    deployed_columns = [
        {
            "database_name": "WAREHOUSE",
            "schema_name": "S",
            "table_name": "T",
            "column_name": name,
            "type_name": type_name,
        }
        for name, type_name in [
            ("SAME ", "VARCHAR "),
            ("RETYPED", "int"),
            ("EXTRA", "date"),
        ]
    ]
    declared_columns = [
        make_dictionary_row(name, mfd_schema_name="S")
        for name in ("SAME", "RETYPED", "PLANNED")
    ]
    assert_rows(
        given(catalog_columns=deployed_columns, data_dictionary=declared_columns)(
            catalog.catalog_dictionary_drift
        ),
        [
            ("S", "T", "RETYPED", "type_differs", "varchar", "int"),
            ("S", "T", "EXTRA", "not_declared", None, "date"),
            ("S", "T", "PLANNED", "not_deployed", "varchar", None),
        ],
    )


def test_fields_are_updated_in_place_or_appended(given):
    run_query = given(
        data_dictionary=[
            make_dictionary_row("HOLD_FLG"),
            make_dictionary_row("CARGO_CD", "T_REOCCUR"),
            make_dictionary_row("CARGO_CD", record_type="FLAT"),
        ],
        legacy_records=[
            make_change_row(
                1, 1, ("CARGO_CD", "a"), None, ("HOLD_FLG", "N"), ("HOLD_FLG", "N")
            ),
            make_change_row(2, 2, ("HOLD_FLG", "Y"), *[("CARGO_CD", "MIX")] * 3),
            make_change_row(3, 3, record_type="FLAT", field_pairs=None),
        ],
    )
    updated_pairs = [
        ("CARGO_CD", "a"),
        None,
        ("HOLD_FLG", "Y"),
        ("HOLD_FLG", "N"),
        ("CARGO_CD", None),
        ("CARGO_CD", "MIX"),
    ]
    assert_rows(
        run_query(records.record_set_fields).select(
            "record_key", "field_pairs", "is_changed"
        ),
        [
            (1, updated_pairs, True),
            (2, [("HOLD_FLG", "Y"), *[("CARGO_CD", "MIX")] * 3], False),
            (3, [], False),
        ],
    )


def test_rejections_cascade_to_descendant_rows(spark, tmp_path):
    tables = {
        "customer": {
            "c_custkey": [1, 2, 3, 4],
            "c_name": ["", "b", None, "d"],
            "c_mktsegment": ["s", "x" * 10, "s", None],
        },
        "orders": {
            "o_orderkey": [1, 2, 3, 3],
            "o_custkey": [1, 2, 1, 1],
            "o_orderdate": [datetime(2024, 1, 1)] * 4,
        },
        "lineitem": {
            "l_orderkey": [1, 1, 1, 1, 2],
            "l_linenumber": [1, 2, 3, 4, 1],
            "l_quantity": [5, None, 256, 0.5, 1],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    expected_customers = [
        (1, "loaded", 6),
        (2, "too_long", None),
        (3, "missing", None),
        (4, "loaded", 0),
    ]
    expected_orders = [
        (1, "loaded", 6),
        (2, "orphan", None),
        *[(3, "duplicate_key", None)] * 2,
    ]
    expected_lines = [
        (1, 1, "loaded", 5),
        (1, 2, "loaded", 1),
        (1, 3, "wrong_type", None),
        (1, 4, "wrong_type", None),
    ]
    assert_rows(
        contract_load(spark, str(tmp_path)),
        [("customer", key, None, *result) for key, *result in expected_customers]
        + [("orders", key, None, *result) for key, *result in expected_orders]
        + [
            ("lineitem", *result)
            for result in [*expected_lines, (2, 1, "orphan", None)]
        ],
    )


def test_loads_table_using_catalog_derived_rules(spark, given, tmp_path):
    table_attrs = {
        "database_name": "D",
        "schema_name": "S",
        "table_name": "T",
        "temporal_type": "NON_TEMPORAL_TABLE",
    }
    id_column = {
        "ordinal_position": 1,
        "column_name": "id",
        "type_name": "int Identity ",
        "column_length": 4,
    }
    note_column = {
        "ordinal_position": 2,
        "column_name": "note",
        "type_name": "varchar",
        "column_precision": 4,
    }
    run_query = given(
        catalog_columns=[
            table_attrs | id_column,
            table_attrs | note_column | {"column_default": "((N'It''s')) "},
        ]
    )
    assert_rows(
        run_query(catalog.catalog_load_rules),
        [
            ("D", "S", "T", 1, "id", 1, 1, 1, None, None, None),
            ("D", "S", "T", 2, "note", *[None] * 3, 4, "literal", "It's"),
        ],
    )
    pq.write_table(
        pa.table({"id": [2, None], "note": ["too long", None], "extra": [1, 2]}),
        tmp_path / "T.parquet",
    )
    main(f"describe-catalog --input {tmp_path} --output {tmp_path}".split())
    options = f"--items T --contract {tmp_path}/rules --run-time 2025-01-01"
    main(f"load-tables --input {tmp_path} --output {tmp_path} {options}".split())
    assert_rows(Dataset(spark, tmp_path / "documents" / "T").read(), [(3, "It's", 2)])
    assert_rows(
        Dataset(spark, tmp_path / "quarantine" / "T").read(),
        [(2, "too long", 1, "too_long")],
    )
