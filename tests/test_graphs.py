"""Tests for graph and similarity operators against brute-force reference results."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from recordferry.operators.frames import create_local_dataframe
from recordferry.operators.graphs import (
    connected_components,
    dependency_depths,
    follow_links,
)
from recordferry.operators.similarity import similar_pairs, cluster_by_similarity
from tests.support import assert_rows


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_follow_links_handles_long_chains_stars_and_cycles(spark, any_size):
    links = {node: node + 1 for node in range(130)} | {
        node: 60 for node in range(200, 300)
    }
    links |= {400: 400, 401: 402, 402: 403, 403: 401, 404: 401}

    def find_root(node):
        for hops in range(len(links) + 1):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    roots_df = follow_links(
        create_local_dataframe(spark, links.items(), "node bigint, target bigint")
    )
    assert_rows(roots_df, [(node, *find_root(node)) for node in links])


def test_connected_components_of_shuffled_path_and_random_edges(spark):
    rng = random.Random(2)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)],
    ]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_local_dataframe(spark, edges * 2, "a int, b int")
    )
    assert_rows(
        components_df,
        [(node, label) for node, label in labels.items() if node != label],
    )


def test_dependency_depths_use_longest_path_and_exclude_cycles(spark, any_size):
    edges = [
        ("x", *pair) for pair in ("ba", "cb", "ca", "dc", "da", "pq", "qp", "rp", "ra")
    ] + [("y", "a", "b")]
    edges_df = create_local_dataframe(
        spark, edges, "graph string, child string, parent string"
    )
    depths_df = dependency_depths(edges_df)
    assert_rows(
        depths_df,
        [
            ("x", "a", 0),
            ("x", "b", 1),
            ("x", "c", 2),
            ("x", "d", 3),
            ("y", "b", 0),
            ("y", "a", 1),
        ],
    )


@pytest.fixture(scope="module")
def sets():
    """Generate duplicate sets, near-duplicate chains, tiny sets and sets above and below the wide-set threshold."""
    rng, token_sets = random.Random(3), []
    for size in (1, 2, 3, 5, 7, 10, 10, 20, 180, 200, 230):
        vocabulary = range(max(25, 2 * size))
        tokens = set(rng.sample(vocabulary, size))
        for _ in range(12):
            token_sets.append(tokens)
            tokens = (
                tokens ^ set(rng.sample(vocabulary, rng.randrange(2 + size // 5)))
                or tokens
            )
    return {
        f"s{i:03}": tokens
        for i, tokens in enumerate(rng.sample(token_sets, len(token_sets)))
    }


def members(spark, sets):
    rows = [(item, str(token)) for item, tokens in sets.items() for token in tokens]
    return create_local_dataframe(spark, rows + rows[:50], "item string, token string")


def brute_force_similar_pairs(sets, threshold):
    pair_sizes = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    return [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pair_sizes
        if Fraction(overlap, union_size) >= threshold
    ]


@pytest.mark.parametrize("threshold", ["0.55", "0.7", "1"])
def test_similar_pairs_match_brute_force(spark, sets, threshold):
    assert_rows(
        similar_pairs(members(spark, sets), float(threshold)),
        brute_force_similar_pairs(sets, Fraction(threshold)),
    )


@pytest.mark.parametrize("crowd", [1000, 2])
def test_clusters_match_brute_force_with_and_without_signature_skew(spark, sets, crowd):
    labels = reference_connected_components(
        sets, [pair[:2] for pair in brute_force_similar_pairs(sets, Fraction("0.7"))]
    )
    assert_rows(cluster_by_similarity(members(spark, sets), 0.7, crowd), labels.items())


def test_similar_pairs_rejects_unsupported_threshold(spark, sets):
    with pytest.raises(ValueError):
        similar_pairs(members(spark, sets), 0.5)
