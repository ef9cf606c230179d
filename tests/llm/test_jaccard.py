import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from recordferry.llm import jaccard, queries
from recordferry.llm.jaccard import JoinSettings, ShingleJoin, group_near_duplicates
from recordferry.workspace import save
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_shuffled_columns


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(rows, threshold=0.75, width=5):
    shingle_sets = sorted(
        (doc_id, shingle_set)
        for doc_id, text in rows
        if (shingle_set := shingles(text, width))
    )
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if not left.isdisjoint(right) and len(left & right) >= Fraction(
            str(threshold)
        ) * len(left | right):
            yield left_id, right_id, len(left & right) / len(left | right)


def brute_force(rows, threshold=0.75, width=5):
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id, _ in find_similar_pairs(rows, threshold, width):
        merged = components[left_id] | components[right_id]
        components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles(text, width)), min(components[doc_id]))
        for doc_id, text in rows
    ]


def generate_near_duplicate_chains(seed):
    """Generate texts by making small edits to earlier ones, so similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [generate_text(f"{seed} {n}", 20 + 15 * n).split() for n in range(6)]
    for n in range(200):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = [f"new{n}"] * rng.randint(
                0, 1
            )
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(), JoinSettings(0.6, 3, fragments=3, waves=2, bucket_bytes=2048)],
    ids=["usual", "crowded"],
)
def test_components_match_brute_force(spark, large_inputs, settings):
    rows = generate_near_duplicate_chains(settings.width)
    expected = brute_force(rows, settings.threshold, settings.width)
    assert_rows(
        group_near_duplicates(documents(spark, rows), settings).drop("text"), expected
    )


def test_similar_pairs_match_brute_force(spark):
    rows = list(
        {
            shingles(text, 5): (doc_id, text)
            for doc_id, text in generate_near_duplicate_chains(1)
        }.values()
    )
    assert_rows(
        ShingleJoin(documents(spark, rows), JoinSettings(waves=1)).links(),
        find_similar_pairs(rows),
    )


def test_handles_ties_and_edge_case_rows(spark):
    long_text = generate_text("long", 400_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "A\tb  c\x0bd e f g h\n"),
        (3, "a b c d e f x"),
        (4, "Two words"),
        (5, " two WORDS"),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (8, None),
        (9, ""),
        (10, " \n"),
        (11, " \n"),
        (12, "two\xa0words"),
        (2, rows[1][1]),
    ]
    rows += [(13, long_text), (14, long_text + " more")]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, "Two words"), (5, "else")])
    )
    result = group_near_duplicates(docs, JoinSettings(waves=1)).collect()
    actual = [(row.doc_id, row.n_shingles, row.component_id) for row in result]
    assert_rows(actual, [*brute_force(rows), (None, 0, None), (5, 1, 5)])
    assert {(2, 4, 1), (3, 3, 3), (5, 1, 4), (7, 1, 7), (11, 0, 11)} <= set(actual)
    assert_conflicting_columns_preserved(result)


def generate_near_duplicates(text, ids):
    """Generate a copy of the text for each ID, with one word replaced."""
    words = text.split()
    return [
        (
            n,
            " ".join(
                [*words[: n % len(words)], f"edit{n}", *words[n % len(words) + 1 :]]
            ),
        )
        for n in ids
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs verified at each step of a join."""
    pair_counts = []
    original_verify = ShingleJoin._verified

    def count_and_verify(join, candidates_df):
        pair_counts.append(
            candidates_df.select("set_id", "other.set_id").distinct().count()
        )
        return original_verify(join, candidates_df)

    monkeypatch.setattr(ShingleJoin, "_verified", count_and_verify)
    return pair_counts


def test_large_cluster_avoids_all_pairs_comparison(spark, compared):
    rows = generate_near_duplicates(generate_text("family", 150), range(600))
    grouped_df = group_near_duplicates(documents(spark, rows), JoinSettings(waves=1))
    assert_rows(grouped_df.select("component_id").distinct(), [(0,)])
    assert sum(compared) < 10 * len(rows)


def test_large_clusters_with_shared_passages_avoid_all_pairs_comparison(
    spark, compared
):
    passage_pairs = combinations(
        [generate_text(f"passage {n}", 75) for n in range(3)], 2
    )
    rows = [
        row
        for n, pair in enumerate(passage_pairs)
        for row in generate_near_duplicates(
            " ".join(pair), range(200 * n, 200 * n + 200)
        )
    ]
    assert_rows(
        group_near_duplicates(documents(spark, rows), JoinSettings(waves=1)).drop(
            "text"
        ),
        brute_force(rows),
    )
    assert sum(compared) < 10 * len(rows)


def test_templated_texts_avoid_all_pairs_comparison(spark, compared):
    rng = random.Random(0)
    slots = [
        [generate_text(f"phrase {slot} {n}", 20) for n in range(4)]
        for slot in range(10)
    ]
    rows = [(n, " ".join(map(rng.choice, slots))) for n in range(600)]
    assert_rows(
        group_near_duplicates(documents(spark, rows), JoinSettings(waves=1)).drop(
            "text"
        ),
        brute_force(rows),
    )
    assert 0 < sum(compared) < len(rows)


def test_cluster_pooling_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "POOLED_FROM", 0)
    # Generate hub candidates for only half of the sets, so many similar pairs must be found across clusters.
    original_hub_candidates = ShingleJoin._hub_candidates
    monkeypatch.setattr(
        ShingleJoin,
        "_hub_candidates",
        lambda join, df: original_hub_candidates(join, df.filter("set_id % 2 = 0")),
    )
    rows = generate_near_duplicate_chains(2)
    assert_rows(
        group_near_duplicates(documents(spark, rows), JoinSettings(waves=1)).drop(
            "text"
        ),
        brute_force(rows),
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    assert_rows(
        queries.jaccard_join(spark, data_dir),
        brute_force(read_sample_rows(data_dir, "documents", "doc_id", "text")),
    )


def test_components_are_joined_without_shuffling_text_column(spark, large_inputs):
    docs = save(documents(spark, [(1, "one text")]))
    assert "text" not in get_shuffled_columns(group_near_duplicates(docs).drop("text"))
