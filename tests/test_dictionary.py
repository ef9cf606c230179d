from collections import Counter, defaultdict
from pathlib import Path

import pytest

from recordferry.plans.dictionary import audits, entities, publishing, type_suggestions
from recordferry.plans.dictionary.entities import Release
from recordferry.plans.dictionary.model import RecordModel
from recordferry.plans.dictionary.queries import dictionary_rows, suggest_column_types
from recordferry.sources.datasets import Folder
from recordferry.sources.keyed import KeyedStore
from tests.support import assert_rows, make_dictionary_row, make_input_tables, table

REGISTERED_STAGE_TABLES = [
    {"table_id": 1, "table_name": "T", "rectype_columns": [None, "KIND"]}
]
HISTORY_OVERRIDES = {"file_source": "F_HIST", "is_history_table": "Y"}


def make_release(spark, *rows, version=242, **lookups):
    return Release(
        make_input_tables(
            spark, data_dictionary=rows, stage_tables=REGISTERED_STAGE_TABLES, **lookups
        ),
        version,
    )


def test_null_and_empty_record_types_match_for_repeating_groups_but_not_for_history(
    spark,
):
    release = make_release(
        spark,
        make_dictionary_row("A", has_history_group="Y"),
        make_dictionary_row("B", sequence_number=2, has_history_group="Y"),
        make_dictionary_row("R", "T_REOCCUR", record_type=""),
        make_dictionary_row("A", "T_HIST", record_type="", **HISTORY_OVERRIDES),
        make_dictionary_row("B", "T_HIST", sequence_number=2, **HISTORY_OVERRIDES),
    )
    columns_df = entities.warehouse_entities(release).filter("table_name = 'T'")
    assert_rows(
        columns_df.select("row_key", "history_table_name"),
        [("242-F-T-001", None), ("242-F-T-002", "T_HIST")],
    )
    sources_df = entities.warehouse_sources(release).select(
        "table_name", "dw_rectype_reoccur"
    )
    assert_rows(sources_df, [("T", 1), ("T_HIST", 0)])


def test_sources_prefer_registered_rectype_column_and_history_uses_all_versions(spark):
    release = make_release(
        spark,
        make_dictionary_row("A"),
        make_dictionary_row("A", "UNREGISTERED", file_source="G"),
        make_dictionary_row("A", "T_HIST", **HISTORY_OVERRIDES),
        make_dictionary_row(
            "A", "T_HIST", version_number=241, record_type="", **HISTORY_OVERRIDES
        ),
    )
    assert_rows(
        entities.sources(release),
        [("PROD-242", "F", "KIND", 1), ("PROD-242", "F_HIST", "RECTYPE", 1)],
    )


def test_conflicting_overrides_report_collisions_and_resolve_to_max_value(spark):
    overrides = [
        {"file_source": "F", "column_name": "A", "data_type": name}
        for name in ("int", "INT", None, "date")
    ]
    release = make_release(
        spark,
        make_dictionary_row("A"),
        make_dictionary_row("A"),
        type_overrides=overrides,
    )
    assert_rows(
        audits.key_collisions(release),
        [("dw_entities", "242-F-T-001", 3), ("sources", "F", 2)],
    )
    assert_rows(
        entities.warehouse_entities(release).select("java_data_type"), [("VARCHAR",)]
    )


def test_key_collisions_count_distinct_history_table_and_type_combinations(spark):
    rows = [
        make_dictionary_row("A", has_history_group="Y", record_type=rectype)
        for rectype in (None, "", "No Rectype")
    ]
    rows += [
        make_dictionary_row("A", name, record_type=rectype, **HISTORY_OVERRIDES)
        for name, rectype in (("H", None), ("H", ""), ("I", ""))
    ]
    overrides = [
        {"file_source": "F", "column_name": "A", "data_type": name}
        for name in ("int", "varchar", None)
    ]
    collisions_df = audits.key_collisions(
        make_release(spark, *rows, type_overrides=overrides)
    )
    assert_rows(
        collisions_df.filter("row_key = '242-F-T-001'"),
        [("dw_entities", "242-F-T-001", 3 * 2)],
    )


def test_backfill_matches_incremental_publishing(spark, store, tmp_path):
    rows = [
        make_dictionary_row(name, version_number=version, sequence_number=ord(name))
        for version in (99, 1000)
        for name in "AB"
    ]
    publishing.publish(make_release(spark, *rows, version=None), store)
    incremental_store = KeyedStore(spark, tmp_path / "stepwise")
    publishing.publish_tables(
        make_release(spark, *rows, version=1000), incremental_store, ["dw_entities"]
    )
    for version in (1000, 99):
        reports = publishing.publish(
            make_release(spark, *rows, version=version), incremental_store
        )
    assert reports == [
        ("sources", 2, 1),
        ("stage_entities", 2, 2),
        ("dw_entities", 2, 2),
        ("dw_sources", 2, 1),
    ]
    for name in (*publishing.RELEASE_TABLES, publishing.VERSION_INDEX):
        assert_rows(incremental_store[name].read(), store[name].read())
    assert (
        publishing.highest_version(store),
        publishing.highest_version(store, "TEST"),
    ) == (1000, None)


def test_delete_version_compares_numerically_and_is_scoped_to_environment(spark, store):
    release = make_release(
        spark,
        *[
            make_dictionary_row("A", version_number=version)
            for version in (99, 242, 1000)
        ],
        version=None
    )
    publishing.publish(release, store)
    publishing.publish(Release(release.tables, 242, "TEST"), store)
    names = [*publishing.VERSIONED_TABLES, publishing.VERSION_INDEX]
    for mode, remaining in (
        ("exact", [99, 1000]),
        ("exact", [99, 1000]),
        ("from", [99]),
    ):
        publishing.delete_version(store, 242, mode)
        assert_rows(
            publishing.entity_counts(store, names),
            [(name, version, 1) for name in names for version in remaining],
        )
    assert_rows(
        publishing.entity_counts(store, names, "TEST"),
        [(name, 242, 1) for name in names],
    )
    with pytest.raises(ValueError):
        publishing.delete_version(store, 242, "all")


def test_record_model_widens_dates_but_not_numbers_and_skips_excluded_files(
    spark, store
):
    rows = [
        make_dictionary_row("D", sql_type="date"),
        make_dictionary_row("N", sql_type="int", sequence_number=2),
    ]
    rows += [
        make_dictionary_row("D", "T_REOCCUR"),
        make_dictionary_row("N", "U"),
        make_dictionary_row("X", file_source="G"),
    ]
    publishing.publish_tables(
        make_release(spark, *rows), store, ["sources", "dw_entities"]
    )
    model = RecordModel.from_store(store, 242, exclude=["G"])
    assert_rows(
        model.widened_types(), [("F", "D", "DATE", "VARCHAR"), ("F", "N", "INT", "INT")]
    )
    assert_rows(
        model.accessors(),
        [("F", "D", "D", "date", True), ("F", "N", "N", "int", False)],
    )


def test_type_suggestions_outperform_stage_type_majority_baseline_on_new_columns(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    dictionary_df = dictionary_rows(spark, data_dir)
    type_counts = defaultdict(Counter)
    for row in (
        type_suggestions.typed_columns(dictionary_df, 242)
        .dropna(subset="declared_type")
        .collect()
    ):
        for stage_type in {row.stage_type, None}:
            type_counts[stage_type][row.declared_type] += 1
    added = (
        type_suggestions.added_columns(dictionary_df, 260, 242)
        .dropna(subset="declared_type")
        .collect()
    )
    baseline_correct = sum(
        type_counts.get(row.stage_type, type_counts[None]).most_common(1)[0][0]
        == row.declared_type
        for row in added
    )
    suggestions = suggest_column_types(spark, data_dir).collect()
    assert all(0 < row.confidence <= 1 for row in suggestions)
    assert (
        sum(row.suggested_type == row.declared_type for row in suggestions)
        >= baseline_correct + (len(added) - baseline_correct) / 4
    )


def test_unseen_columns_fall_back_to_most_common_type_and_empty_model_returns_null(
    spark,
):
    rows = [
        make_dictionary_row("A_DT", sql_type="DATE"),
        make_dictionary_row("B"),
        make_dictionary_row("C"),
        make_dictionary_row("D", sql_type=None),
    ]
    rows += [
        make_dictionary_row(name, version_number=260, legacy_easy_data_type="new")
        for name in ("Z_DT", "Z", "B", "HASH")
    ]
    dictionary_df = table(spark, "data_dictionary", rows)
    added_df = type_suggestions.added_columns(dictionary_df, 260, 242)
    for version, expected in ((242, ["date", "varchar"]), (1, [None, None])):
        model = type_suggestions.train(
            type_suggestions.typed_columns(dictionary_df, version)
        )
        suggestions_df = type_suggestions.suggest(added_df, model).select(
            "column_name", "suggested_type"
        )
        assert_rows(suggestions_df, zip(["Z_DT", "Z"], expected))
