import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from recordferry.llm import queries
from recordferry.llm.filter_audit import (
    COUNTERS,
    PackedCounters,
    audit_filters,
    failure_masks,
)
from recordferry.operators.frames import create_local_dataframe
from tests.llm.corpus import assert_matches_sql, generate_text, with_conflicting_columns
from tests.support import assert_rows


def tables(spark, docs, labels=()):
    schemas = (
        "doc_id bigint, text string, lang string",
        "doc_id bigint, quality int, toxic int",
    )
    return [
        with_conflicting_columns(
            create_local_dataframe(spark, *rows_and_schema).repartition(3)
        )
        for rows_and_schema in zip((docs, labels), schemas)
    ]


def get_failed_filters(doc_id, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    is_duplicate = any(
        None not in (doc_id, other_id)
        and other_id < doc_id
        and (other_text or "") == text
        for other_id, other_text, _ in docs
    )
    has_excess_uppercase = 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)
    failure_flags = [
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        has_excess_uppercase,
        re.search("[#$%&*|]", text),
        is_duplicate,
    ]
    return {name for name, failed in zip("ABCDE", failure_flags) if failed}


def run_filter_permutations(evaluated_docs, filter_names):
    """Apply the filters sequentially, in every order, to (failed filters, is good, is toxic, count) tuples."""
    rows, shapley = [], Counter()
    for order in permutations(filter_names):
        remaining = evaluated_docs
        for step, name in enumerate(order, 1):
            removed, remaining = [doc for doc in remaining if name in doc[0]], [
                doc for doc in remaining if name not in doc[0]
            ]
            failures = [doc for doc in evaluated_docs if name in doc[0]]
            exclusive_failures = [doc for doc in evaluated_docs if doc[0] == {name}]
            groups = [
                remaining,
                removed,
                failures,
                exclusive_failures,
                [doc for doc in removed if doc[1]],
                [doc for doc in removed if doc[2]],
            ]
            n_remaining, n_removed, n_failed, *other_counts = (
                sum(doc[3] for doc in group) for group in groups
            )
            rows.append(
                (
                    order,
                    step,
                    n_remaining,
                    n_removed,
                    n_failed - n_removed,
                    *other_counts,
                )
            )
            shapley[name] += n_removed
    return [(*row, shapley[row[0][row[1] - 1]]) for row in rows]


def test_packed_counters_do_not_overflow_within_limit():
    mask_counts = [
        (mask, mask % 3 == 0, mask % 5 == 0, 2**50 + mask) for mask in range(32)
    ] + [(1, True, True, 2**55)]
    evaluated_docs = [
        ({bit for bit in range(5) if mask >> bit & 1}, *rest)
        for mask, *rest in mask_counts
    ]
    assert PackedCounters(5).total(mask_counts).T.tolist() == [
        list(row[2:]) for row in run_filter_permutations(evaluated_docs, range(5))
    ]
    with pytest.raises(OverflowError):
        PackedCounters(5).total([(1, False, False, 2**57)])


def test_filter_threshold_boundaries(spark):
    unique_words = [f"w{n}" for n in range(200)]
    cases = [
        ("\x0b".join(unique_words), ""),
        (" ".join(unique_words[1:]), "A"),
        ("\xa0".join(unique_words), "A"),
        (" ".join(unique_words[:100] * 2), ""),
        (" ".join([*unique_words[:100] * 2, "w0"]), "B"),
        ("ABC" + "📦" * 97, "A"),
        ("ABC" + "📦" * 96, "AC"),
        ("É|", "AD"),
        ("É|", "ADE"),
    ]
    docs, _ = tables(spark, [(n, text, "xx") for n, (text, _) in enumerate(cases)])
    expected_masks = [
        sum(1 << "ABCDE".index(name) for name in failed_filters)
        for _, failed_filters in cases
    ]
    assert_rows(failure_masks(docs).select("doc_id", "mask"), enumerate(expected_masks))


def test_edge_cases_and_skewed_rows_match_brute_force(spark, any_size):
    texts = [
        None,
        "",
        " \n",
        generate_text(0, 250),
        generate_text(1, 250).upper(),
        "a a a #",
        generate_text(2, 250) + " $",
    ]
    docs = [
        (
            n,
            texts[3] if n % 3 == 0 else texts[n % 7],
            ["en", "en", None, "", "fr"][n % 5],
        )
        for n in range(60)
    ]
    docs += [
        docs[0],
        docs[5],
        (None, texts[3], "de"),
        (None, "alone", "de"),
        (70, "alone", "de"),
        (71, generate_text(3, 200_000), "de"),
    ]
    labels = [(n, n % 2, None if n % 3 else 1) for n in range(40)] + [
        (0, 1, 0),
        (1, 1, 0),
        (None, 1, 1),
        (99, 1, 1),
    ]
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column_index] == 1} - {None}
        for column_index in (1, 2)
    )
    expected = []
    for part in ("", "de", "en", "fr"):
        evaluated_docs = [
            (get_failed_filters(n, text or "", docs), n in good_ids, n in toxic_ids, 1)
            for n, text, lang in docs
            if (lang or "") == part
        ]
        expected += [
            (part, "".join(order), *counts)
            for order, *counts in run_filter_permutations(evaluated_docs, "ABCDE")
        ]
    docs_df, labels_df = tables(spark, docs, labels)
    assert_rows(
        audit_filters(
            docs_df.selectExpr("*", "1 AS part", "2 AS mask", "0 AS quality"), labels_df
        ),
        expected,
    )


def test_supports_custom_filters_and_grouping_column(spark):
    filters = {
        "long": lambda text: F.length(text) > 2,
        "unsure": lambda text: F.when(text == "abc", True),
    }
    audit_df = audit_filters(
        *tables(spark, [(1, "a", None), (1, "abc", None), (1, "abcd", None)]),
        filters,
        "doc_id",
    )
    assert_rows(
        audit_df.filter("step = 2").select("part", "filter_order", *COUNTERS),
        [
            ("1", "long,unsure", 1, 0, 1, 0, 0, 0, 1),
            ("1", "unsure,long", 1, 1, 1, 1, 0, 0, 3),
        ],
    )


def test_handles_empty_inputs(spark):
    assert audit_filters(*tables(spark, [], [(1, 1, 1)])).collect() == []
    assert (
        audit_filters(*tables(spark, [(1, "a", "en")]))
        .filter("good_lost + toxic_lost = 0")
        .count()
        == 600
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(spark, queries.filter_interactions, data_dir)
