import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordferry.llm import queries
from recordferry.llm.arrays import mix64
from recordferry.llm.seeds import BLOOM_FILTER_BYTES, SeedJoin
from recordferry.llm.tiling import benchmark_matches, flag_contaminated, greedy_tiles
from recordferry.operators.frames import create_local_dataframe
from recordferry.workspace import save
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_shuffled_columns


def make_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def brute_force_tiles(item, document, min_match):
    item = [*item, "item ends"]
    document = [*document, "document ends"]
    tiles = []
    while True:
        longest_match = (0, 0, min_match - 1)
        for item_start in range(len(item)):
            for doc_start in range(len(document)):
                length = 0
                while item[item_start + length] == document[doc_start + length]:
                    length += 1
                if length > longest_match[2]:
                    longest_match = (item_start, doc_start, length)
        item_start, doc_start, length = longest_match
        if length < min_match:
            return tiles
        (
            item[item_start : item_start + length],
            document[doc_start : doc_start + length],
        ) = ["item tile"] * length, ["a tile"] * length
        tiles.append(longest_match)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_tiles_match_brute_force(item, document, min_match):
    word_hashes = [mix64(np.array(words, np.uint64)) for words in (item, document)]
    assert greedy_tiles(*word_hashes, min_match) == brute_force_tiles(
        item, document, min_match
    )


@pytest.mark.parametrize("filter_bytes", [8, BLOOM_FILTER_BYTES])
def test_handles_reordered_passages_ties_and_edge_cases(spark, filter_bytes):
    item_text = make_numbered_words(0, 20)
    items = [
        (7, item_text),
        (7, item_text),
        (8, item_text),
        (9, "too short"),
        (10, None),
        (11, ""),
        (None, "z " * 30),
    ]
    uncontaminated = (False, 0, None, None, None)
    cases = [
        (
            1,
            f"x {make_numbered_words(12, 20)}, y {make_numbered_words(0, 12).upper()}!",
            (True, 2, 7, 1.0, [(0, 10, 12), (12, 1, 8)]),
        ),
        (2, make_numbered_words(5, 15), (True, 2, 7, 0.5, [(5, 0, 10)])),
        (2, make_numbered_words(5, 15), (True, 2, 7, 0.5, [(5, 0, 10)])),
        (2, make_numbered_words(5, 14), uncontaminated),
        (3, f"{make_numbered_words(0, 6)} " * 5, uncontaminated),
        (
            4,
            " x ".join(make_numbered_words(n, n + 4) for n in range(0, 20, 4)),
            uncontaminated,
        ),
        (
            5,
            f"{generate_text(0, 300_000, 'kalomé')} {item_text}",
            (True, 2, 7, 1.0, [(0, 300_000, 20)]),
        ),
        (6, "z " * 100_000, (True, 1, None, 1.0, [(0, 0, 30)])),
        (7, "far too short", (True, 1, 9, 1.0, [(0, 1, 2)])),
        (7, "too, too far short", uncontaminated),
        (8, None, uncontaminated),
        (9, "", uncontaminated),
        (None, item_text, uncontaminated),
    ]
    docs_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    result = flag_contaminated(
        docs_df,
        with_conflicting_columns(make_benchmark_df(spark, items)),
        filter_bytes=filter_bytes,
    ).collect()
    assert_rows(
        [(row.doc_id, row[-5:]) for row in result], [case[::2] for case in cases]
    )
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_frequent_seeds_cause_no_false_negatives(spark, large_inputs, threshold):
    rng = random.Random(0)
    phrases = [make_numbered_words(10 * n, 10 * n + 3 + n % 4) for n in range(30)]

    def generate_rows(count):
        return [
            (n, " ".join(rng.choices(phrases, [0.8**rank for rank in range(30)], k=4)))
            for n in range(count)
        ]

    docs, items, expected = generate_rows(150), generate_rows(25), []
    docs += [(n, f"{'x ' * n}{items[0][1]}") for n in range(150, 220)]
    items += [(n, items[0][1]) for n in range(25, 35)]
    for doc_id, text in docs:
        for item_id, item in items:
            tiles = sorted(brute_force_tiles(item.split(), text.split(), 3))
            if (
                coverage := sum(tile[2] for tile in tiles) / len(item.split())
            ) >= threshold:
                expected.append((doc_id, item_id, coverage, tiles))
    matches_df = benchmark_matches(
        documents(spark, docs), make_benchmark_df(spark, items), threshold, 3
    )
    assert_rows(matches_df.drop("text_key"), expected)


def test_matches_short_items_in_full_and_cjk_text_by_character(spark):
    # Synthetic benchmark questions.
    items = [
        (1, "Name the fourth moon"),
        (2, "下列哪一条河流经过三个国家？请选择正确的答案。"),
        (3, "Zyzzyva"),
        (4, "𠀀の本"),
    ]
    cases = [
        ("Quiz: name the FOURTH moon!", 1, [(0, 1, 4)]),
        ("name the fourth planet, not the fourth moon", None, None),
        (
            "第3题请选择正确的答案：下列哪一条河流经过三个国家呢",
            2,
            [(0, 11, 13), (13, 3, 8)],
        ),
        ("下列哪一条路最短", None, None),
        ("甲虫zyzzyva很小", 3, [(0, 2, 1)]),
        ("zyzzyvas x𠀀の本y", 4, [(0, 2, 3)]),
    ]
    flagged_df = flag_contaminated(
        documents(spark, [(n, case[0]) for n, case in enumerate(cases)]),
        make_benchmark_df(spark, items),
    )
    assert_rows(flagged_df.select("text", "item_id", "tiles"), cases)


def test_flagging_does_not_shuffle_text_column(spark, large_inputs):
    docs_df = save(documents(spark, [(1, make_numbered_words(0, 9))]))
    assert "text" not in get_shuffled_columns(
        flag_contaminated(
            docs_df, make_benchmark_df(spark, [(1, make_numbered_words(0, 9))])
        ).drop("text")
    )


def test_boilerplate_does_not_cause_join_explosion(spark):
    boilerplate = make_numbered_words(0, 19)
    questions = [make_numbered_words(100 * n, 100 * n + 21) for n in range(1, 201)]
    benchmark_df = make_benchmark_df(
        spark,
        [(n, f"{boilerplate} {question}") for n, question in enumerate(questions)],
    )
    docs_df = documents(
        spark,
        [(n, f"{question} x {boilerplate}") for n, question in enumerate(questions)],
    )
    seed_join = SeedJoin(docs_df, benchmark_df, 0.5, 5, BLOOM_FILTER_BYTES)
    assert seed_join.probes().groupBy("seed").count().filter("count > 1").isEmpty()
    assert seed_join.candidates().count() == len(questions)


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(
            documents(spark, []),
            make_benchmark_df(spark, [(1, make_numbered_words(0, 9))]),
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(
            documents(spark, [(1, make_numbered_words(0, 9))]),
            make_benchmark_df(spark, []),
        )
        .first()
        .contaminated
    )


def test_decontamination_query_matches_brute_force(spark, data_dir):
    def read_tokenized_rows(table_name, id_column):
        for row_id, text in read_sample_rows(data_dir, table_name, id_column, "text"):
            words = re.findall(r"[^\W_]+", (text or "").lower())
            yield row_id, words, set(zip(*[words[n:] for n in range(5)]))

    items = list(read_tokenized_rows("benchmark", "item_id"))
    expected = []
    for doc_id, words, doc_ngrams in read_tokenized_rows("documents", "doc_id"):
        candidates = [
            item for _, item, item_ngrams in items if item_ngrams & doc_ngrams
        ]
        coverages = [
            sum(tile[2] for tile in brute_force_tiles(item, words, 5)) / len(item)
            for item in candidates
        ]
        expected.append(
            (
                doc_id,
                max(
                    (coverage for coverage in coverages if coverage >= 0.5),
                    default=None,
                ),
            )
        )
    assert any(coverage for _, coverage in expected)
    assert_rows(
        queries.decontamination(spark, data_dir).select("doc_id", "coverage"), expected
    )
