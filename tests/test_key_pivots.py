"""Unique key discovery on a large table uses one shuffle per pivot and returns exact results."""

import random

import pytest

from recordferry.operators import unique_keys
from recordferry.operators.frames import create_local_dataframe
from tests.test_discovery import brute_force_keys


@pytest.mark.parametrize("colliding_seeds", [(), (0, 1)])
def test_column_sets_with_pivot_need_no_separate_pass(
    spark, monkeypatch, colliding_seeds
):
    rng = random.Random(5)
    column_names = "abcdefgh"
    validation_passes = []
    rows = [
        [rng.randrange(cardinality) for cardinality in (3, 4, 5, 6, 7, 8, 3000, 4000)]
        for _ in range(1500)
    ]
    rows = [(*row[:-1], str(row[-1])) for row in rows]
    input_df = create_local_dataframe(
        spark,
        rows + rows[:9],
        ", ".join(f"{name} int" for name in column_names[:-1]) + ", h string",
    )
    original_test = unique_keys._test
    original_hash = unique_keys._hash

    def weak_hash(df, column_index, seed):
        return original_hash(df, column_index, seed).bitwiseAND(
            7 << 3 * column_index if seed in colliding_seeds else -1
        )

    monkeypatch.setattr(unique_keys, "PLANNING_ROWS", 500)
    monkeypatch.setattr(unique_keys, "_hash", weak_hash)
    monkeypatch.setattr(
        unique_keys,
        "_test",
        lambda *args: validation_passes.append(args) or original_test(*args),
    )
    expected = brute_force_keys(rows, column_names)
    assert unique_keys.minimal_keys(input_df, sets_per_pass=1) == expected
    assert len(validation_passes) < len(expected) / 2
