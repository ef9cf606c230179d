import numpy as np
import pytest

from recordferry.llm import queries, topk
from recordferry.llm.cells import assign_cells
from recordferry.llm.topk import NO_SCORE, SortedLists, top_k
from recordferry.operators.frames import create_local_dataframe
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns
from tests.support import assert_rows


def make_embeddings_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force(vectors, query_id, k):
    scores = [
        (-int(vectors[query_id] @ vector), vec_id)
        for vec_id, vector in enumerate(vectors)
        if vec_id != query_id
    ]
    return [(vec_id, -negated_score) for negated_score, vec_id in sorted(scores)[:k]]


@pytest.mark.parametrize(
    "rows, dimensions, spread",
    [(1, 3, 5), (4, 2, 5), (300, 1, 3), (300, 3, 1), (200, 4, 10**9)],
)
def test_search_matches_brute_force_with_ties_and_large_values(
    rows, dimensions, spread
):
    vectors = np.random.default_rng(rows).integers(
        -spread, spread + 1, (rows, dimensions)
    )
    scores, neighbor_ids = SortedLists(np.arange(rows), vectors).search(
        np.arange(rows), vectors, 5
    )
    for query_id in range(rows):
        hits = [
            (vec_id, score)
            for vec_id, score in zip(neighbor_ids[query_id], scores[query_id])
            if score != NO_SCORE
        ]
        assert hits == brute_force(vectors, query_id, 5)


def test_score_bound_terminates_search_early():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    index = SortedLists(np.arange(len(vectors)), vectors)
    scores, neighbor_ids = index.search(np.arange(1), vectors[:1], 10)
    assert list(zip(neighbor_ids[0], scores[0])) == brute_force(vectors, 0, 10)
    assert index.scored_pairs < len(vectors) / 5


def test_handles_hot_vector_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(1).integers(-4, 5, (240, 4))
    vectors[::3] = 4
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.astype(float).tolist()))
    expected = [
        (q, rank, *hit)
        for q in range(100)
        for rank, hit in enumerate(brute_force(vectors, q, 10), 1)
    ]
    assert_rows(
        top_k(
            embeddings_df,
            embeddings_df.filter("vec_id < 100"),
            scale=1,
            shard_values=200,
        ),
        expected,
    )


def test_prunes_most_shards_for_clustered_vectors(spark, large_inputs, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(0, 1000, (20, 32))[np.arange(2000) % 20]
        + rng.normal(0, 100, (2000, 32))
    ).astype(int)
    pair_counts, original_search = [], topk._searched

    def search_spy(shards_df, probes_df, *args):
        pair_counts.append(
            shards_df.select(topk.SHARD_KEY)
            .join(probes_df.select(topk.SHARD_KEY), topk.SHARD_KEY)
            .count()
        )
        return original_search(shards_df, probes_df, *args)

    monkeypatch.setattr(topk, "_searched", search_spy)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.astype(float).tolist()))
    expected = [
        (q, rank, *hit)
        for q in range(40)
        for rank, hit in enumerate(brute_force(vectors, q, 10), 1)
    ]
    assert_rows(
        top_k(
            embeddings_df,
            embeddings_df.filter("vec_id < 40"),
            scale=1,
            shard_values=3300,
        ),
        expected,
    )
    assert sum(pair_counts) < 0.1 * 40 * len(vectors)


def test_cell_upper_bound_covers_all_member_scores(spark):
    vectors = np.random.default_rng(3).integers(-(10**9), 10**9, (60, 3))
    vectors_df = create_local_dataframe(
        spark,
        enumerate(vectors.astype(float).tolist()),
        "vec_id bigint, vector array<double>",
    )
    assigned_df, cells = assign_cells(vectors_df, len(vectors), 3, 40)
    assert cells.sizes.sum() == len(vectors)
    for row in assigned_df.collect():
        assert cells.within_reach(vectors.astype(float), vectors @ vectors[row.vec_id])[
            :, row.cell
        ].all()


def test_handles_extreme_values_and_ties_in_single_vector_shards(spark):
    rows = [
        [1.0, 0.0],
        [2.0, 1e30],
        [2.0, -1.7e308],
        [2.0],
        [2.0, 5.0],
        [-1e300, 0.0],
        [3.0, 1.7e308],
    ]
    embeddings_df = make_embeddings_df(spark, enumerate(rows))
    for k in (1, 3):
        result_df = top_k(
            embeddings_df,
            embeddings_df.filter("vec_id = 0"),
            k,
            scale=1,
            shard_values=1,
        )
        assert_rows(result_df, [(0, 1, 6, 3), (0, 2, 1, 2), (0, 3, 2, 2)][:k])


def test_handles_invalid_duplicate_and_variable_length_embeddings(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        (1, [1.0, 1.0]),
        (2, [2.0]),
        (2, [2.0]),
        (2, [1.0]),
        (3, []),
        (4, [-0.5, 0.5] + [1.0] * 5000),
        (None, [9.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [*rows, *enumerate(invalid_embeddings, 5)])
    )
    queries_df = embeddings_df.filter("vec_id = 1 OR vec_id > 4")
    assert_rows(
        top_k(embeddings_df, queries_df, scale=1),
        [(1, 1, 2, 2), (1, 2, 3, 0), (1, 3, 4, -1)],
    )
    assert_rows(
        top_k(embeddings_df, queries_df, 1, scale=1, exclude_own=False), [(1, 1, 1, 2)]
    )


def test_scores_all_finite_vectors_and_raises_only_if_returned_score_overflows(spark):
    rows = [[1.0, 0.0], [3e6, 0.0], [2.0, 1e30], [1.0, -1.7e308], [-1e300, 0.0]]
    embeddings_df = make_embeddings_df(spark, enumerate(rows))
    assert_rows(
        top_k(embeddings_df, embeddings_df.filter("vec_id = 0"), 3),
        [(0, 1, 1, 3_000_000 * 2**20), (0, 2, 2, 2**21), (0, 3, 3, 2**20)],
    )
    cancellation_df = make_embeddings_df(
        spark, [(0, [1e40, 1.0, 1e40]), (1, [1e40, 7.0, -1e40])]
    )
    assert_rows(
        top_k(cancellation_df, cancellation_df, scale=1), [(0, 1, 1, 7), (1, 1, 0, 7)]
    )
    with pytest.raises(Exception, match="score of 4 for query 0 overflows"):
        top_k(embeddings_df, embeddings_df.filter("vec_id = 0"), 4).collect()


def test_handles_empty_inputs(spark):
    empty_df = make_embeddings_df(spark, [])
    nonempty_df = make_embeddings_df(spark, [(1, [1.0])])
    assert (
        top_k(empty_df, nonempty_df).collect()
        == top_k(nonempty_df, empty_df).collect()
        == []
    )


def test_top_k_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(spark, queries.threshold_top_k, data_dir)
