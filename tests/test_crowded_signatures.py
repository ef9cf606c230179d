"""Tests for the similarity join on a small vocabulary, where every token is frequent."""

import random
from itertools import combinations

from recordferry.operators import similarity
from recordferry.operators.frames import create_local_dataframe
from tests.support import assert_rows


def test_extended_signatures_reduce_candidate_pairs_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(0)
    sets = [set(rng.sample(range(40), 12)) for _ in range(1200)]
    sets += [tokens ^ {rng.randrange(40)} for tokens in sets[:100]]
    sets += [set(rng.sample(range(8), rng.randint(1, 4))) for _ in range(100)]
    rows = [(item, token) for item, tokens in enumerate(sets) for token in tokens]
    candidate_counts = []
    original_extend = similarity._lengthened

    def extend_and_count_candidates(signatures_df, *args):
        extended_df = original_extend(signatures_df, *args)
        for df in (signatures_df, extended_df):
            candidate_counts.append(
                df.groupBy("signature")
                .count()
                .selectExpr("sum(count * count)")
                .first()[0]
            )
        return extended_df

    monkeypatch.setattr(similarity, "_lengthened", extend_and_count_candidates)
    result_df = similarity.similar_pairs(
        create_local_dataframe(spark, rows, "item int, token int"), 0.65
    )
    pairs = combinations(enumerate(sets), 2)
    assert_rows(
        result_df.select("a", "b"),
        [(a, b) for (a, x), (b, y) in pairs if 20 * len(x & y) >= 13 * len(x | y)],
    )
    assert candidate_counts[1] < candidate_counts[0] / 2
