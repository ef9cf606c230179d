import random

import pytest

from recordferry.functions.occurrences import WIDE_RECORD_THRESHOLD
from recordferry.operators.frames import create_local_dataframe
from recordferry.plans.records.mapping import table_rows
from tests.support import assert_rows

RECORD_SCHEMA = (
    "id int, is_child boolean, table_name string, modification_count int, "
    "field_pairs array<struct<name: string, value: string>>, columns array<struct<field_name: string>>"
)


def expected_rows(record_id, is_child, pairs, field_names):
    named_pairs = [pair for pair in pairs or [] if pair and pair[0]]
    field_values = [
        [value for field, value in named_pairs if field == name] for name in field_names
    ]
    for index in range(max(map(len, field_values)) if is_child else 1):
        yield record_id, index + 1, [
            values[index] if index < len(values) else None for values in field_values
        ]


@pytest.mark.parametrize("width", [4, 2 * WIDE_RECORD_THRESHOLD])
def test_aligns_values_by_occurrence_for_narrow_and_wide_records(spark, width):
    rng = random.Random(width)
    field_names = [None, *[f"F{n}" for n in range(width)]]
    records = [
        [
            (rng.choice(field_names), rng.choice([None, "", str(n)]))
            for n in range(width)
        ]
        for _ in range(20)
    ]
    records += [None, None, [], [], [None, *records[0]], [None, *records[1]]]
    cases = [
        (record_id, record_id % 2 == 1, pairs)
        for record_id, pairs in enumerate(records)
    ]
    input_rows = [
        (record_id, is_child, "T", 1, pairs, [(name,) for name in field_names])
        for record_id, is_child, pairs in cases
    ]
    result_df = table_rows(
        create_local_dataframe(spark, input_rows, RECORD_SCHEMA)
    ).select("id", "occurrence", "column_values")
    assert_rows(
        result_df, [row for case in cases for row in expected_rows(*case, field_names)]
    )
