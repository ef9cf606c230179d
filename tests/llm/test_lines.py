import random

from recordferry.llm import queries
from recordferry.llm.lines import remove_repeated_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan


def brute_force(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[index] for index in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        ), sorted(removed_indices)


def test_handles_overlaps_duplicates_and_edge_case_rows(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (1, "a\nb\nc\nd", "a\nb\nc\nd", []),
        (2, "x\na\nb\nc\nd\ny\n", "x\ny\n", [1, 2, 3, 4]),
        (3, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd", []),
        (4, "\nb\n \nc\nd\n", "\n", [1, 2, 3, 4]),
        (5, "p\nq\nr\np\nq\nr", "p\nq\nr", [3, 4, 5]),
        (6, "a\nb\nc", "", [0, 1, 2]),
        (6, "same\nid\nonly", "same\nid\nonly", []),
        (7, "ab\nc\nd", "ab\nc\nd", []),
        (8, None, None, []),
        (9, "", "", []),
        (10, "\n\n\n\n\n", "\n\n\n\n\n", []),
        (None, "a\nb\nc", "a\nb\nc", []),
    ]
    result = remove_repeated_lines(
        with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    ).collect()
    assert_rows(
        [(row.doc_id, row.text, row.removed_lines) for row in result],
        [(case[0], *case[2:]) for case in cases],
    )
    assert_conflicting_columns_preserved(result)


def test_skewed_windows_and_long_text_match_brute_force(spark, any_size):
    rng = random.Random(0)
    rows = [
        (n, "\n".join(rng.choices(["", " ", *"abcdefg"], k=rng.randrange(12))))
        for n in range(200)
    ]
    rows += [(n, f"{n}\nhot\nfooter\nlines") for n in range(200, 700)]
    rows.append((700, "\n".join(str(n % 40_000) for n in range(100_000))))
    assert_rows(remove_repeated_lines(documents(spark, rows)), brute_force(rows))


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir):
    assert_matches_sql(spark, queries.line_dedup, data_dir)
    assert "Python" not in get_physical_plan(queries.line_dedup(spark, data_dir))
