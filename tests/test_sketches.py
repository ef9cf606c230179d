"""Compare sketch-based estimates with exact results."""

import random
from collections import Counter, defaultdict

import pytest

from recordferry.operators.frames import create_local_dataframe
from recordferry.operators.sketches import (
    find_heavy_hitters,
    range_boundaries,
    text_statistics,
)
from recordferry.plans.dictionary.queries import approx_row_key_ranges
from recordferry.plans.records.queries import approx_field_statistics
from recordferry.sources.inputs import read_table
from tests.support import assert_rows


def assert_balanced_boundaries(boundaries_df, keys, tolerance):
    sorted_keys = sorted(set(keys))
    boundaries = sorted(boundaries_df.collect())
    assert [boundary_number for boundary_number, _ in boundaries] == list(range(1, 16))
    for boundary_number, key in boundaries:
        assert (
            abs(sorted_keys.index(key) + 1 - boundary_number * len(sorted_keys) / 16)
            <= tolerance * len(sorted_keys) + 1
        )


def assert_statistics_close(statistics, values):
    count, distinct_count, *quantiles = statistics
    lengths = sorted(map(len, values))
    assert count == len(values)
    assert distinct_count == pytest.approx(len(set(values)), rel=0.05, abs=2)
    for probability, quantile in zip((0.5, 0.99), quantiles):
        ranks = [rank for rank, length in enumerate(lengths, 1) if length == quantile]
        assert min(abs(rank - probability * count) for rank in ranks) <= count / 100 + 1


def test_heavy_hitter_counts_are_exact(spark):
    values = (
        ["hot"] * 3000
        + ["edge"] * 100
        + ["under"] * 99
        + [str(number) for number in range(6801)]
    )
    rows = [("a", value) for value in values + [None] * 5000] + [("b", "")]
    heavy_hitters_df = find_heavy_hitters(
        create_local_dataframe(spark, rows, "series string, value string"), 0.01
    )
    expected = [
        ("a", value, count) for value, count in Counter(values).items() if count >= 100
    ]
    assert_rows(heavy_hitters_df, [*expected, ("b", "", 1)])


def test_range_boundaries_ignore_duplicates_when_sampling(spark):
    keys = [f"k{number}" for number in range(60_000)] + ["k7"] * 30_000
    keys_df = create_local_dataframe(spark, zip(keys + [None]), "key string")
    assert_balanced_boundaries(range_boundaries(keys_df, "key", 16), keys, tolerance=0)


def test_range_boundaries_handle_low_cardinality_and_empty_input(spark):
    assert_balanced_boundaries(
        range_boundaries(
            create_local_dataframe(spark, zip("ba"), "key string"), "key", 16
        ),
        "ba",
        tolerance=0,
    )
    assert (
        range_boundaries(
            create_local_dataframe(spark, [], "key string"), "key", 16
        ).count()
        == 0
    )


def test_dictionary_row_key_ranges_are_balanced(spark, data_dir):
    dictionary_df = read_table(spark, data_dir, "data_dictionary").filter(
        "source_environment = 'LEGACY'"
    )
    key_parts = dictionary_df.select(
        "version_number", "file_source", "table_name", "sequence_number"
    ).collect()
    keys = [
        f"{version}-{file_source}-{table_name}-"
        + ("" if sequence is None else f"{sequence:03}")
        for version, file_source, table_name, sequence in key_parts
    ]
    assert_balanced_boundaries(
        approx_row_key_ranges(spark, data_dir), keys, tolerance=0
    )


def test_text_statistics_handle_large_groups_and_empty_strings(spark):
    rng = random.Random(4)
    random_strings = [
        "📦" * rng.randrange(40) + str(rng.randrange(900)) for _ in range(40_000)
    ]
    values_by_group = {"many": random_strings, "blank": [""] * 9}
    rows = [
        (group, value)
        for group, values in values_by_group.items()
        for value in [*values, None]
    ] + [("nulls", None)]
    statistics_rows = text_statistics(
        create_local_dataframe(spark, rows, "grp string, value string"),
        ["grp"],
        "value",
    ).collect()
    assert {row.grp for row in statistics_rows} == set(values_by_group)
    for row in statistics_rows:
        assert_statistics_close(row[1:], values_by_group[row.grp])


def test_feed_field_statistics_are_within_tolerance(spark, data_dir):
    values_by_field = defaultdict(list)
    for file_source, field_pairs in (
        read_table(spark, data_dir, "legacy_records")
        .select("file_source", "field_pairs")
        .collect()
    ):
        for pair in field_pairs or []:
            if pair and None not in pair[:]:
                values_by_field[file_source, pair.name].append(pair.value)
    statistics_by_field = {
        row[:2]: row[2:] for row in approx_field_statistics(spark, data_dir).collect()
    }
    assert statistics_by_field.keys() == values_by_field.keys()
    for field, statistics in statistics_by_field.items():
        assert_statistics_close(statistics, values_by_field[field])
