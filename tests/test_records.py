import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from recordferry.functions.conversions import STANDARD_CONVERSIONS
from recordferry.plans.records import feed, mapping, profiling, record_types
from recordferry.plans.records.layouts import layout_columns
from recordferry.plans.records.queries import infer_record_types
from recordferry.sources.datasets import Dataset
from recordferry.sources.inputs import InputFolder
from tests.support import assert_rows, make_change_row, make_dictionary_row, table

BIG_KEY = 10**29
DICTIONARY = [
    make_dictionary_row("RECORD_KEY"),
    make_dictionary_row(
        "DATE_R", legacy_column_name="DATE", sql_type="DATE", has_history_group="Y"
    ),
    make_dictionary_row("F_TAG", column_length=2),
    make_dictionary_row("N", "T_REOCCUR", sql_type="smallint"),
    make_dictionary_row(
        "AMT", "T_REOCCUR", sql_type="decimal", column_length=5, decimal_places=2
    ),
    make_dictionary_row("RECORD_KEY", "BARE", record_type="B"),
    make_dictionary_row("N", "LONE_REOCCUR", record_type="L"),
]
# Synthetic records with deliberately malformed values.
FEED = [
    make_change_row(1, BIG_KEY, ("DATE", "1999-01-01"), ("N", "9")),
    make_change_row(
        2,
        BIG_KEY,
        ("N", "1"),
        ("DATE", "2024-02-29"),
        None,
        ("AMT", "1.5"),
        ("N", None),
        ("N", "x"),
        ("E", "e"),
    ),
    make_change_row(
        3,
        2,
        ("DATE", " "),
        ("F_TAG", "one"),
        ("F_TAG", "two"),
        ("N", None),
        is_history=True,
    ),
    make_change_row(4, 3, record_type="B", field_pairs=None),
    make_change_row(5, 3, ("A", "a"), record_type="B", is_history=True),
    make_change_row(6, 4, ("N", "1"), record_type="L"),
    make_change_row(7, 5, file_source="UNKNOWN"),
    make_change_row(8, 6, ("N", "1"), source_deleted=True),
]


@pytest.fixture(scope="module")
def changes(spark):
    return table(spark, "legacy_records", FEED + FEED[:2])


@pytest.fixture(scope="module")
def layouts(spark):
    return layout_columns(table(spark, "data_dictionary", DICTIONARY * 2), 242)


def test_child_rows_align_by_occurrence_and_pad_with_nulls(changes, layouts):
    child_df = mapping.child_rows(feed.live_records(changes), layouts).filter(
        F.col("record_key") > 10
    )
    assert_rows(
        child_df.select("occurrence", "column_values"),
        [(1, ["1.5", "1"]), (2, [None, None]), (3, [None, "x"])],
    )


def test_merge_handles_out_of_order_and_duplicate_batches(spark, any_size, store):
    rng = random.Random(6)
    rows = [
        make_change_row(
            change_id,
            rng.choice([0, change_id % 17]),
            modification_count=rng.randrange(4),
        )
        | {"source_deleted": change_id % 3 == 0}
        for change_id in range(90)
    ]
    shuffled = rng.sample(rows, len(rows))
    for batch in (shuffled[:50], shuffled[30:] * 2, shuffled[:50]):
        feed.merge_changes(table(spark, "legacy_records", batch), store)
    latest_by_key = {
        row["record_key"]: row
        for row in sorted(rows, key=lambda row: row["modification_count"])
    }
    change_counts = Counter(row["record_key"] for row in rows)
    assert_rows(
        feed.stored_records(store).select("record_key", "change_id", "change_count"),
        [
            (key, row["change_id"], change_counts[key])
            for key, row in latest_by_key.items()
            if not row["source_deleted"]
        ],
    )


def test_field_name_edit_distance_uses_code_points(spark, layouts):
    field_pairs = [("date", None), ("DAT📦", "1"), ("UNRELATED", "1"), ("N", "1")]
    records_df = feed.live_records(
        table(spark, "legacy_records", [make_change_row(1, 1, *field_pairs)])
    )
    undeclared_df = profiling.undeclared_fields(records_df, layouts).select(
        "field_name", "nearest_name", "distance"
    )
    assert_rows(
        undeclared_df,
        [("date", "DATE", 0), ("DAT📦", "DATE", 1), ("UNRELATED", None, None)],
    )


def test_infers_missing_record_types_including_for_empty_records(spark, tmp_path):
    dictionary_rows = [
        make_dictionary_row("X", tag, file_source=file_source, record_type=tag)
        for file_source in "FG"
        for tag in "AB"
    ]
    training_rows = [
        make_change_row(index, index, (tag.lower(), None), record_type=tag)
        for index, tag in enumerate("AAB")
    ]
    unlabeled_rows = [
        make_change_row(10, 10, ("b", "1"), ("new", "1")),
        make_change_row(11, 11, record_type="?"),
        make_change_row(12, 12, file_source="G"),
    ]
    records_df = feed.live_records(
        table(spark, "legacy_records", training_rows + unlabeled_rows)
    )
    layouts_df = layout_columns(table(spark, "data_dictionary", dictionary_rows), 242)
    predictions_df = record_types.infer_tags(
        records_df, layouts_df, datetime(2025, 1, 1), Dataset(spark, tmp_path)
    )
    assert_rows(
        predictions_df.select("record_key", "predicted_tag"),
        [(10, "B"), (11, "A"), (12, None)],
    )


def test_record_type_inference_halves_majority_class_baseline_errors(spark, data_dir):
    inputs = InputFolder(spark, data_dir)
    layouts_df = layout_columns(inputs["data_dictionary"], 242)
    examples_df = record_types.build_examples(
        feed.live_records(inputs["legacy_records"]), layouts_df
    )
    tag_counts = defaultdict(Counter)
    for row in examples_df.filter(
        "known_tag IS NOT NULL AND modify_ts < '2024-10-01'"
    ).collect():
        tag_counts[row.file_source][row.known_tag] += 1
    holdout_rows = infer_record_types(spark, data_dir).dropna().collect()
    baseline_errors = sum(
        tag_counts[row.file_source].most_common(1)[0][0] != row.known_tag
        for row in holdout_rows
    )
    assert len(holdout_rows) > 100
    assert (
        sum(row.predicted_tag != row.known_tag for row in holdout_rows)
        <= baseline_errors / 2
    )
