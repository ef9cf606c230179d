import hashlib
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordferry.llm import queries
from recordferry.llm.suffixes import (
    _SuffixSorter,
    group_equal_suffixes,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def brute_force(rows, depth):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - depth + 1):
            first_seen.setdefault(data[start : start + depth], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - depth + 1):
            if doc_id is not None and first_seen[data[start : start + depth]] < doc_id:
                removal_mask[start : start + depth] = b"\1" * depth
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], retained_bytes


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=300).map(bytes),
    st.integers(1, 20),
)
def test_radix_sort_groups_duplicate_windows_in_order(data, depth):
    starts = np.arange(len(data) - depth + 1)
    actual = defaultdict(list)
    for start, group in zip(
        *group_equal_suffixes(
            np.frombuffer(data, np.uint8), starts, np.zeros_like(starts), depth
        )
    ):
        actual[group].append(start)
    expected = defaultdict(list)
    for start in starts:
        expected[data[start : start + depth]].append(start)
    assert list(actual.values()) == [
        offsets for _, offsets in sorted(expected.items()) if len(offsets) > 1
    ]


def test_removes_only_duplicate_spans_of_at_least_50_bytes(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (1, f"<{passage}>"),
        (2, f"({passage[:49]})"),
        (3, f"!{passage}?"),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    changed_df = remove_repeated_passages(documents(spark, rows), waves=1).filter(
        "size(removed_spans) > 0"
    )
    assert_rows(
        changed_df.select("doc_id", "removed_spans", "kept"), [(3, [(1, 51)], b"!?")]
    )


@pytest.mark.parametrize(
    "depth, bucket_bytes", [(50, 2**23), (50, 8000), (7, 4000), (1, 2**16)]
)
def test_edge_cases_and_skewed_rows_match_brute_force(
    spark, large_inputs, depth, bucket_bytes
):
    shared_passage = generate_text("shared", 15)
    duplicate_text = generate_text("copied", 40)
    rows = [
        (n, f"{generate_text(n, n % 7)}{shared_passage}{generate_text(-n, 9)}")
        for n in range(-5, 55)
    ]
    rows += [(n, duplicate_text) for n in range(100, 130)]
    rows += [
        (200, None),
        (201, ""),
        (None, duplicate_text),
        (100, duplicate_text),
        (101, duplicate_text),
        (101, f"other {shared_passage}"),
    ]
    rows += [
        (202, "a" * 400),
        (203, "ba" * 90 + "a" * 70),
        (204, generate_text("self", 20) * 3),
        (205, "\0" * 60),
        (206, "\0" * 99),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS kept"
    )
    result = remove_repeated_passages(
        docs_df, depth, waves=2, bucket_bytes=bucket_bytes
    ).collect()
    assert_rows(
        [(row.doc_id, row.removed_spans, bytes(row.kept)) for row in result],
        brute_force(rows, depth),
    )
    assert_conflicting_columns_preserved(result)


def test_deduplicates_texts_spanning_multiple_slices(spark):
    long_text = generate_text("long", 180_000)
    rows = [(1, long_text), (2, f"start {long_text[1000:-1000]} end")]
    assert_rows(
        remove_repeated_passages(documents(spark, rows)).drop("text"),
        brute_force(rows, 50),
    )


def test_hot_anchors_are_distributed_across_buckets():
    sorter = _SuffixSorter(50, 1, 2**23)
    texts = [
        f"{generate_text(n, 9)} a line that all of them share {generate_text(-n, 9)}"
        for n in range(1, 3000)
    ]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text_key": [0] * len(texts), "text": texts}
    )
    anchors, counts = np.unique(
        np.concatenate([run[2] for run in sorter._anchored_runs(batch)]),
        return_counts=True,
    )

    def compute_skew_ratio(hot_anchors):
        sizes = [
            len(payload)
            for payload in next(sorter.deal([batch], 0, 256, hot_anchors))[
                "parcel"
            ].to_pylist()
        ]
        return max(sizes) / np.mean(sizes)

    assert compute_skew_ratio(anchors[:0]) > 10
    assert compute_skew_ratio(anchors[counts > 30]) < 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_suffix_dedup_query_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, spans, retained_bytes in brute_force(
        read_sample_rows(data_dir, "documents", "doc_id", "text"), 50
    ):
        removed_length = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                removed_length + len(retained_bytes),
                removed_length,
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_rows(queries.suffix_dedup(spark, data_dir), expected)
