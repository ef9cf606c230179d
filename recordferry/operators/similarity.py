"""Exact Jaccard similarity between sets, without comparing all pairs.

Identical sets are deduplicated first. Each set's tokens are sorted by ascending frequency, and two sets
can meet the threshold only if their prefixes share two tokens (prefix filtering; Xiao et al. 2008, and
Wang, Li and Feng 2012). Sets are therefore joined only on a signature made of a pair of rare tokens. When
the vocabulary stops growing with the data and a signature becomes hot, it is extended with more tokens.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.operators.dedupe import greatest_per_key
from recordferry.operators.frames import union_all
from recordferry.operators.graphs import connected_components
from recordferry.operators.skew import join_lookup, salted_join
from recordferry.workspace import materialize_with_metric, save

# Sets larger than this are indexed by single tokens, because they would produce too many token pairs.
LARGE_SET_SIZE = 200
# A signature shared by more sets than this is extended or, when clustering, its sets are compared with a hub set first.
HOT_SIGNATURE_THRESHOLD = 32


def _validate_threshold(threshold: float) -> Fraction:
    if not 0.5 < threshold <= 1:
        raise ValueError(
            "The threshold must be above 0.5, so that different similar sets share two tokens"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _ceil_fraction(size: Column, share: Fraction) -> Column:
    """Return the ceiling of ``size * share``."""
    return F.floor(
        (size.cast("bigint") * share.numerator + share.denominator - 1)
        / share.denominator
    ).cast("int")


def _min_overlaps(threshold: Fraction) -> tuple[Column, Column]:
    """Return the minimum overlap for a set of a given ``size``, as the larger and as the smaller set of a pair."""
    return _ceil_fraction(F.col("size"), threshold), _ceil_fraction(
        F.col("size"), 2 * threshold / (1 + threshold)
    )


def _deduplicate_sets(item_tokens_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets, each keyed by its minimum item, and a mapping from every item to that ``leader``."""
    item_tokens_df = item_tokens_df.select("item", "token").distinct()
    frequencies_df = item_tokens_df.groupBy("token").agg(
        F.count("*").alias("frequency")
    )
    with_frequency_df = join_lookup(
        item_tokens_df, frequencies_df, ["token"], spread_by=["item"]
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("frequency", "token")))[
        "token"
    ]
    items_df = (
        with_frequency_df.groupBy("item")
        .agg(sorted_tokens.alias("tokens"))
        .withColumn("digest", F.sha2(F.to_json("tokens"), 256))
    )
    items_df = save(items_df)
    distinct_df = items_df.groupBy("digest").agg(
        F.min("item").alias("item"), F.first("tokens").alias("tokens")
    )
    sets = save(distinct_df.withColumn("size", F.size("tokens")))
    representatives_df = sets.select("digest", F.col("item").alias("leader"))
    item_mapping_df = salted_join(
        items_df.select("item", "digest"),
        representatives_df,
        ["digest"],
        "inner",
        ["item"],
    )
    return sets.drop("digest"), item_mapping_df.drop("digest")


def _signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate prefix signatures, one row per set and signature.

    ``reach`` is the maximum possible overlap if the signature holds the first shared tokens.
    ``indexed`` marks the signatures for which the set can be the smaller one of a pair.
    ``passed`` is the 1-based position of the signature's last token in the set.
    """
    size, (min_overlap_as_larger, min_overlap_as_smaller) = F.col(
        "size"
    ), _min_overlaps(threshold)
    prefix_tokens_df = sets.select(
        "item",
        "size",
        F.slice("tokens", 1, size - min_overlap_as_larger + 2).alias("prefix"),
    ).select("*", F.posexplode("prefix").alias("at", "first"))
    single_tokens_df = prefix_tokens_df.filter(size > LARGE_SET_SIZE).select(
        "item",
        "size",
        F.xxhash64("first").alias("signature"),
        (size - F.col("at")).alias("reach"),
        (F.col("at") + 1).alias("passed"),
    )
    token_pairs_df = (
        prefix_tokens_df.filter(min_overlap_as_larger <= LARGE_SET_SIZE)
        .select(
            "*",
            F.posexplode(F.slice("prefix", F.col("at") + 2, size)).alias(
                "gap", "second"
            ),
        )
        .withColumns(
            {
                "signature": F.xxhash64("first", "second"),
                "reach": size - F.col("at") - F.col("gap"),
            }
        )
        .withColumn("passed", F.col("at") + F.col("gap") + 2)
        .select(single_tokens_df.columns)
    )
    can_meet_overlap = F.col("reach") >= min_overlap_as_smaller
    pair_signatures_df = token_pairs_df.withColumn(
        "indexed", can_meet_overlap & (size <= LARGE_SET_SIZE)
    )
    return single_tokens_df.withColumn("indexed", can_meet_overlap).unionByName(
        pair_signatures_df
    )


def _extend_signatures(
    signatures: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Extend each ``parent`` signature with every token that could be the next one shared with a similar set.

    ``least_size``, the minimum size of the sets indexed under a signature, limits how many tokens can be skipped.
    """
    (min_overlap_as_larger, min_overlap_as_smaller), last_position = _min_overlaps(
        threshold
    ), F.col("passed")
    min_overlap = F.greatest(
        min_overlap_as_larger,
        _ceil_fraction(
            F.col("size") + F.col("least_size"), threshold / (1 + threshold)
        ),
    )
    next_tokens = F.posexplode(
        F.slice("tokens", last_position + 1, F.col("reach") - min_overlap + 1)
    ).alias("gap", "token")
    eligible_df = signatures.filter(F.col("reach") >= min_overlap).join(
        sets.select("item", "tokens"), "item"
    )
    max_overlap = F.col("reach") - F.col("gap")
    return eligible_df.select(*signatures.columns, next_tokens).select(
        "item",
        "size",
        F.col("signature").alias("parent"),
        F.xxhash64("signature", "token").alias("signature"),
        max_overlap.alias("reach"),
        (last_position + F.col("gap") + 1).alias("passed"),
        (F.col("indexed") & (max_overlap >= min_overlap_as_smaller)).alias("indexed"),
    )


def _lengthened(
    signatures: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Repeatedly replace hot signatures with their extensions while that reduces the number of candidate pairs.

    Sets small enough to match without another shared token also keep the shorter signature.
    """
    finalized_dfs = []
    pair_count = (F.count("*").cast("double") * F.count_if("indexed")).alias("meetings")
    min_indexed_size = F.min(F.when(F.col("indexed"), F.col("size"))).alias(
        "least_size"
    )
    for signature_length in count(2):
        stats_df = signatures.groupBy("signature").agg(
            F.count("*").alias("sets"), pair_count, min_indexed_size
        )
        hot_stats_df, hot_count = materialize_with_metric(
            save, stats_df.filter(F.col("sets") > HOT_SIGNATURE_THRESHOLD), F.count("*")
        )
        if not hot_count:
            break
        hot_df = salted_join(
            signatures,
            hot_stats_df.filter("meetings > 0"),
            ["signature"],
            "inner",
            ["item"],
        )
        extended_df = save(_extend_signatures(hot_df, sets, threshold))
        extended_counts_df = (
            extended_df.groupBy("parent", "signature")
            .agg(pair_count)
            .groupBy("parent")
            .sum("meetings")
        )
        comparison_df = hot_stats_df.withColumnRenamed("signature", "parent").join(
            extended_counts_df.toDF("parent", "after"), "parent", "left"
        )
        to_split_df, split_count = materialize_with_metric(
            save,
            comparison_df.filter("coalesce(after, 0) < meetings").select("parent"),
            F.count("*"),
        )
        if not split_count:
            break
        flagged_df = salted_join(
            signatures,
            to_split_df.withColumn("signature", to_split_df.parent),
            ["signature"],
            "left",
            ["item"],
        )
        should_keep = F.col("parent").isNull() | (
            _min_overlaps(threshold)[0] <= signature_length
        )
        finalized_dfs.append(save(flagged_df.filter(should_keep).drop("parent")))
        signatures = save(
            salted_join(
                extended_df, to_split_df, ["parent"], "left_semi", ["item"]
            ).drop("parent")
        )
    return union_all([*finalized_dfs, signatures])


def _candidate_pairs(
    probes: DataFrame, index: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs of a set ``a`` and a smaller set ``b`` that share a signature and could meet the threshold."""
    indexed_df = index.filter("indexed").select(
        "signature", F.struct("size", "item", "reach").alias("other")
    )
    min_overlap = _ceil_fraction(
        F.col("size") + F.col("other.size"), threshold / (1 + threshold)
    )
    return (
        salted_join(probes, indexed_df, ["signature"], "inner", ["item"])
        .filter(F.struct("size", "item") > F.struct("other.size", "other.item"))
        .filter(F.least("reach", "other.reach") >= min_overlap)
        .select(F.col("item").alias("a"), F.col("other.item").alias("b"))
    )


def _verified(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    pairs_df = candidates.distinct()
    for side in ("a", "b"):
        pairs_df = pairs_df.join(
            sets.select(
                F.col("item").alias(side), F.col("tokens").alias(f"tokens_{side}")
            ),
            side,
        )
    overlaps_df = pairs_df.withColumn(
        "shared", F.size(F.array_intersect("tokens_a", "tokens_b"))
    )
    union_size = F.size("tokens_a") + F.size("tokens_b") - F.col("shared")
    similar_df = overlaps_df.filter(
        F.col("shared") >= _ceil_fraction(union_size, threshold)
    )
    return similar_df.select(
        "a", "b", "shared", (F.col("shared") / union_size).alias("similarity")
    )


def similar_pairs(item_tokens_df: DataFrame, threshold: float) -> DataFrame:
    """Given ``item`` and ``token`` rows, return all pairs ``a`` < ``b`` with Jaccard similarity >= ``threshold``.

    Also returns the number of ``shared`` tokens and the ``similarity``. Items with identical sets are
    expanded into pairs only in the last step, so that cost is proportional to the output size.
    """
    threshold_fraction = _validate_threshold(threshold)
    sets, item_mapping_df = _deduplicate_sets(item_tokens_df)
    signatures = _lengthened(
        save(_signatures(sets, threshold_fraction)), sets, threshold_fraction
    )
    self_pairs_df = sets.select("item", "item", "size", F.lit(1.0)).toDF(
        "a", "b", "shared", "similarity"
    )
    matches_df = _verified(
        _candidate_pairs(signatures, signatures, threshold_fraction),
        sets,
        threshold_fraction,
    ).unionByName(self_pairs_df)
    left_items_df = save(
        item_mapping_df.select("leader", "item")
        .toDF("a", "item_a")
        .join(matches_df, "a")
        .hint("rebalance", "item_a")
    )
    pairs_df = salted_join(
        left_items_df,
        item_mapping_df.select("leader", "item").toDF("b", "item_b"),
        ["b"],
        "inner",
        ["item_a"],
    )
    return pairs_df.filter(
        (F.col("a") != F.col("b")) | (F.col("item_a") < F.col("item_b"))
    ).select(
        F.least("item_a", "item_b").alias("a"),
        F.greatest("item_a", "item_b").alias("b"),
        "shared",
        "similarity",
    )


def _with_cluster_id(
    rows: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    labelled_df = rows.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return labelled_df.withColumn("family", F.coalesce("component", node_col)).drop(
        "component"
    )


def cluster_by_similarity(
    item_tokens_df: DataFrame,
    threshold: float,
    hot_threshold: int = HOT_SIGNATURE_THRESHOLD,
) -> DataFrame:
    """Return each ``item`` with its cluster ID (``family``): the minimum item connected to it through similar pairs.

    To avoid comparing all pairs in a large cluster, sets that share a hot signature are first compared
    with a single hub set. That usually connects most of them. Only the sets outside the signature's
    largest cluster are then compared with the rest, so no edge between clusters is missed.
    """
    threshold_fraction = _validate_threshold(threshold)
    sets, item_mapping_df = _deduplicate_sets(item_tokens_df)
    signatures = save(_signatures(sets, threshold_fraction))
    stats_df = signatures.groupBy("signature").agg(
        F.count("*").alias("sets"), F.min("item").alias("hub")
    )
    hubs_df, hot_count = materialize_with_metric(
        save, stats_df.filter(F.col("sets") > hot_threshold).drop("sets"), F.count("*")
    )
    cold_df = signatures.join(hubs_df, "signature", "left_anti")
    hot_df = signatures.join(hubs_df, "signature")
    hub_pairs_df = hot_df.select(F.col("item").alias("a"), F.col("hub").alias("b"))
    components_df = connected_components(
        _verified(
            _candidate_pairs(cold_df, cold_df, threshold_fraction).unionByName(
                hub_pairs_df
            ),
            sets,
            threshold_fraction,
        )
    )
    if hot_count:
        hot_df = save(_with_cluster_id(hot_df, "item", components_df))
        largest_clusters_df = greatest_per_key(
            hot_df.groupBy("signature", "family").count(),
            ["signature"],
            ["count", "family"],
        )
        remaining_df = hot_df.join(
            largest_clusters_df, ["signature", "family"], "left_anti"
        )
        candidates = _candidate_pairs(
            remaining_df, hot_df, threshold_fraction
        ).unionByName(_candidate_pairs(hot_df, remaining_df, threshold_fraction))
        edges_df = _verified(candidates, sets, threshold_fraction).select("a", "b")
        components_df = connected_components(
            edges_df.unionByName(components_df.toDF("a", "b"))
        )
    return _with_cluster_id(item_mapping_df, "leader", components_df).select(
        "item", "family"
    )
