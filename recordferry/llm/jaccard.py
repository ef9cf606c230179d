"""Exact Jaccard similarity join on word shingles using vertical partitioning (FS-Join, Rong et al., 2017).

1. Documents with identical shingle sets are deduplicated to a single set up front.
2. Shingles are counted and globally ordered by ascending frequency. Shingles unique to one set cannot
   contribute to an overlap, so only their count is kept.
3. Prefix filtering generates candidate pairs: two similar sets must share a shingle near the start of both.
4. Each set has a parity bitmap: one bit per hash bin, set if the bin holds an odd number of its shingles. The Hamming
   distance is a lower bound on the symmetric difference, which prunes most candidates in the join (Sandes et al., 2020).
5. The global order is range-partitioned into fragments, splitting every set into segments. A pair's overlap
   is counted per fragment and then summed.

Sets, shingles and words are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.llm.arrays import (
    GOLDEN_RATIO_64,
    isin_sorted,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
    find_runs,
    mix64,
    split_batches,
)
from recordferry.llm.documents import (
    DOCUMENT_KEY,
    select_valid_documents,
    join_document_results,
)
from recordferry.llm.parcels import (
    BUCKET_BYTES,
    PARCEL_SCHEMA,
    bucket_count,
    find_hot_keys,
    run_in_waves,
    pack_parcels,
    probe_stride,
    save_and_clean_shuffle,
    unpack_parcels,
    assign_waves,
)
from recordferry.llm.words import hash_whitespace_words, hash_ngrams
from recordferry.operators.frames import get_parallelism
from recordferry.operators.graphs import connected_components
from recordferry.operators.skew import salted_join
from recordferry.workspace import materialize_with_metric, save

POSTING_DTYPE = np.dtype([("shingle", "<u8"), ("set_id", "<u8")])
# A rank is a shingle's global sort key: its frequency class in the high bits, followed by its truncated hash.
FREQUENCY_BITS = 6
MAX_FREQUENCY = 2**FREQUENCY_BITS - 1
# Before a set is paired with more than this many sets with the same label, it is checked against their union.
POOLED_FROM = 16
# The 64-bit words of a parity bitmap. At a threshold of 0.75, they prune dissimilar sets of up to about 1,500 shingles.
PARITY_WORDS = [f"word_{index}" for index in range(16)]


@dataclass(frozen=True)
class JoinSettings:
    """``threshold`` and ``width`` determine the result. The other settings only tune execution; see ``parcels``."""

    threshold: float = 0.75
    width: int = 5
    fragments: int = 8
    waves: int = 3
    bucket_bytes: int = BUCKET_BYTES

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.fragments, self.waves) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and width, fragments and waves positive"
            )

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with this overlap meet the Jaccard threshold, using exact arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            threshold.denominator + threshold.numerator
        ) * overlap >= threshold.numerator * (size + other_size)


def shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingles, the size of each set, and the id of each set."""
    hashes, offsets = words = hash_whitespace_words(texts)
    shingles, counts = hash_ngrams(words, width)
    lengths = np.diff(offsets)
    short_rows = np.flatnonzero((lengths > 0) & (lengths < width))
    short_hashes = np.zeros(len(short_rows), np.uint64)
    for pos in range(width - 1):
        has_word = lengths[short_rows] > pos
        short_hashes[has_word] = (
            short_hashes[has_word] * GOLDEN_RATIO_64
            + hashes[offsets[short_rows[has_word]] + pos]
        )
    shingles = mix64(
        np.insert(shingles, lengths_to_offsets(counts)[short_rows], short_hashes)
    )
    counts[short_rows] = 1

    bounds = lengths_to_offsets(counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct_indices, _ = find_runs(shingles, offsets_to_run_ids(bounds))
    shingles = shingles[distinct_indices]
    bounds = np.searchsorted(distinct_indices, bounds)
    return shingles, np.diff(bounds), mix64(run_sums(shingles, bounds))


def _summarise_shingle_sets(
    batches: Iterator[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    stride = probe_stride(POSTING_DTYPE, settings.bucket_bytes)
    for batch in split_batches(batches):
        shingles, sizes, set_ids = shingle_sets(batch["text"], settings.width)
        sampled_shingles = shingles[stride - 1 :: stride].view(np.int64)
        probes = pa.ListArray.from_arrays(
            (lengths_to_offsets(sizes) // stride).astype(np.int32), sampled_shingles
        )
        columns = {"set_id": set_ids.view(np.int64), "size": sizes, "probes": probes}
        yield pa.record_batch({name: batch[name] for name in DOCUMENT_KEY} | columns)


def _partition_postings(
    batches: Iterator[pa.RecordBatch],
    settings: JoinSettings,
    wave: int,
    buckets: int,
    crowded: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Partition each distinct set's postings into buckets by shingle, salting the hot keys in ``crowded``."""
    for batch in split_batches(batches):
        shingles, sizes, set_ids = shingle_sets(batch["text"], settings.width)
        is_first_copy = np.zeros(len(sizes), bool)
        is_first_copy[np.unique(set_ids, return_index=True)[1]] = True
        selected = np.flatnonzero(
            np.repeat(is_first_copy, sizes)
            & (assign_waves(shingles, settings.waves) == wave)
        )
        shingles = shingles[selected]
        posting_set_ids = np.repeat(set_ids, sizes)[selected]
        keys = np.where(
            isin_sorted(shingles, crowded), shingles ^ posting_set_ids, shingles
        )
        yield pack_parcels(
            np.column_stack([shingles, posting_set_ids]).ravel().view(POSTING_DTYPE),
            keys,
            buckets,
        )


def _distinct_postings(postings: np.ndarray) -> np.ndarray:
    """Sort postings by shingle and deduplicate them."""
    postings = postings.take(np.argsort(postings["shingle"]))
    _, counts = find_runs(postings["shingle"])
    tie_indices = np.flatnonzero(np.repeat(counts > 1, counts))
    ties = postings.take(tie_indices)
    postings[tie_indices] = ties.take(np.lexsort([ties["set_id"], ties["shingle"]]))
    return postings.take(find_runs(postings["shingle"], postings["set_id"])[0])


def _rank(
    batches: Iterator[pa.RecordBatch], bucket_bytes: int, crowded: np.ndarray
) -> pa.RecordBatch:
    """Return the ranks of a bucket's shared shingles, grouped by set."""
    postings = np.zeros(0, POSTING_DTYPE)
    for chunk in unpack_parcels(batches, POSTING_DTYPE, bucket_bytes):
        postings = _distinct_postings(np.concatenate([postings, chunk]))
    shingles = postings["shingle"].copy()
    _, counts = find_runs(shingles)
    frequency = np.repeat(
        np.minimum(2 * np.log2(counts), MAX_FREQUENCY).astype(np.uint64), counts
    )
    frequency[isin_sorted(shingles, crowded)] = MAX_FREQUENCY
    shared_indices = np.flatnonzero(frequency)
    shared_indices = shared_indices[np.argsort(postings["set_id"][shared_indices])]
    ranks = (frequency[shared_indices] << 63 - FREQUENCY_BITS) | (
        shingles[shared_indices] >> FREQUENCY_BITS + 1
    )
    set_ids = postings["set_id"][shared_indices].view(np.int64)
    starts, counts = find_runs(set_ids)
    rank_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), ranks.view(np.int64)
    )
    return pa.record_batch({"set_id": set_ids[starts], "ranks": rank_lists})


class ShingleJoin:
    """Similarity self-join over the globally ordered shingle sets of a corpus.

    ``members`` holds each document's ``set_id`` and ``size``. ``sets`` holds each distinct non-empty set with its
    ``label``, the smallest id among its documents. Both are materialized in the shared workspace.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        self.settings = settings
        texts = select_valid_documents(docs)
        schema = "doc_id bigint, text_key int, set_id bigint, size bigint, probes array<bigint>"
        summaries = texts.mapInArrow(
            partial(_summarise_shingle_sets, settings=settings), schema
        )
        summaries, posting_count = materialize_with_metric(
            save, summaries, F.sum("size")
        )
        self.members = summaries.drop("probes").filter("size > 0").distinct()
        self.sets = save(
            summaries.filter("size > 0")
            .groupBy("set_id", "size")
            .agg(F.min("doc_id").alias("label"))
        )
        ranks = self._shared_ranks(
            texts.select("text"), posting_count or 0, find_hot_keys(summaries)
        )
        self._ordered = save_and_clean_shuffle(self._linkable_sets(ranks))
        self._segments = save(self._cut_into_fragments())
        self._parities = save(self._fold_into_parities())

    def _shared_ranks(
        self, texts: DataFrame, postings: int, crowded: np.ndarray
    ) -> DataFrame:
        settings = self.settings
        wave_bytes = postings * POSTING_DTYPE.itemsize / settings.waves
        buckets = bucket_count(texts.sparkSession, wave_bytes, settings.bucket_bytes)

        def rank_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _rank(batches, settings.bucket_bytes, crowded)

        def rank_wave(wave: int) -> DataFrame:
            partition_fn = partial(
                _partition_postings,
                settings=settings,
                wave=wave,
                buckets=buckets,
                crowded=crowded,
            )
            partitioned = texts.mapInArrow(partition_fn, PARCEL_SCHEMA)
            return partitioned.groupBy("bucket").applyInArrow(
                rank_bucket, "set_id bigint, ranks array<bigint>"
            )

        return run_in_waves(settings.waves, rank_wave)

    def _linkable_sets(self, ranks: DataFrame) -> DataFrame:
        """Return the sets with enough shared shingles to meet the threshold, with those shingles' sorted ``ranks``."""
        set_ranks = (
            ranks.repartition("set_id")
            .groupBy("set_id")
            .agg(F.flatten(F.collect_list("ranks")).alias("ranks"))
        )
        n_shared = F.size("ranks").cast("bigint")
        eligible = set_ranks.join(self.sets, "set_id").filter(
            self.settings.suffices(n_shared, F.col("size"), n_shared)
        )
        return eligible.withColumn("ranks", F.sort_array("ranks"))

    def _cut_into_fragments(self) -> DataFrame:
        """Split each set into one ``segment`` per ``fragment``. Quantile boundaries keep fragments roughly balanced."""
        sample = self._ordered.select(
            F.col("ranks")[F.pmod("set_id", F.size("ranks")).cast("int")].alias("rank")
        )
        probabilities = [
            index / self.settings.fragments for index in range(self.settings.fragments)
        ]
        bounds = [
            0,
            *map(int, sample.approxQuantile("rank", probabilities, 0.01)[1:]),
            2**63,
        ]

        def build_segment(low: int, high: int) -> Column:
            return F.filter("ranks", lambda rank: rank.between(low, high - 1))

        segments = F.array(
            *[
                build_segment(low, high)
                for low, high in zip(bounds, bounds[1:])
                if low < high
            ]
        )
        exploded = self._ordered.select(
            "set_id", F.posexplode_outer(segments).alias("fragment", "segment")
        )
        return exploded.filter(F.size("segment") > 0)

    def _fold_into_parities(self) -> DataFrame:
        """Compute each set's ``parity`` bitmap and ``shared`` shingle count. A rank's low bits select its bin."""
        word = F.shiftright("rank", 6) % len(PARITY_WORDS)
        bit = F.expr("shiftleft(1L, int(rank % 64))")
        words = [
            F.bit_xor(F.when(word == n, bit).otherwise(0)).alias(name)
            for n, name in enumerate(PARITY_WORDS)
        ]
        ranks = self._ordered.select("set_id", F.explode("ranks").alias("rank"))
        return ranks.groupBy("set_id").agg(
            F.struct(F.count("*").alias("shared"), *words).alias("parity")
        )

    def _prefixes(self) -> DataFrame:
        """Return each ``rank`` that could be a set's first match with a similar set, and its suffix length ``rest``."""
        ranked = self._ordered.select("*", F.posexplode("ranks").alias("place", "rank"))
        suffix_length = (F.size("ranks") - F.col("place")).cast("bigint").alias("rest")
        prefixes = ranked.select("set_id", "label", "size", "rank", suffix_length)
        return prefixes.filter(
            self.settings.suffices(F.col("rest"), F.col("size"), F.col("rest"))
        )

    def _could_link(self) -> Column:
        max_overlap = F.least("rest", "other.rest")
        return self.settings.suffices(max_overlap, F.col("size"), F.col("other.size"))

    def _parities_allow(self) -> Column:
        left = F.col("parity")
        right = F.col("other.parity")
        hamming_distance = sum(
            F.bit_count(left[word].bitwiseXOR(right[word])) for word in PARITY_WORDS
        )
        max_overlap = F.shiftright(
            left["shared"] + right["shared"] - hamming_distance, 1
        )
        return self.settings.suffices(max_overlap, F.col("size"), F.col("other.size"))

    def _hub_candidates(self, prefixes: DataFrame) -> DataFrame:
        """Pair each set at a rank with only that rank's hub: the set with the lowest fraction of rarer shingles."""
        suffix_ratio = (F.col("rest") / F.col("size")).alias("closeness")
        hub = F.max(F.struct(suffix_ratio, "set_id", "label", "size", "rest")).alias(
            "other"
        )
        hubs = (
            prefixes.groupBy("rank")
            .agg(hub, F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        matches = salted_join(prefixes, hubs, ["rank"], "inner", ["set_id"]).filter(
            "set_id != other.set_id"
        )
        other = F.col("other").dropFields("closeness", "rest").alias("other")
        pairs = save(
            matches.filter(self._could_link())
            .select("set_id", "label", "size", other)
            .distinct()
        )
        pairs = pairs.withColumn("hub", F.col("other.set_id"))
        with_parity = pairs.join(self._parities, "set_id")
        hub_parities = self._parities.toDF("hub", "hub_parity")
        pairs = salted_join(
            with_parity, hub_parities, ["hub"], "inner", ["set_id"], keys_from=pairs
        )
        pairs = pairs.withColumn(
            "other", F.col("other").withField("parity", F.col("hub_parity"))
        )
        return pairs.filter(self._parities_allow())

    def _contested(self, prefixes: DataFrame) -> DataFrame:
        """Return the prefix rows whose rank occurs under multiple labels, each with its set's ``parity``."""
        ranks = prefixes.groupBy("rank").agg(
            (F.min("label") != F.max("label")).alias("is_contested")
        )
        multi_label = salted_join(
            prefixes,
            save(ranks.filter("is_contested")),
            ["rank"],
            "left_semi",
            ["set_id"],
        )
        # A small prefix table can fan out into many pairs, so repartition to full parallelism regardless of size.
        return multi_label.repartition(
            get_parallelism(prefixes.sparkSession), "set_id"
        ).join(self._parities, "set_id")

    def _cross_candidates(self, prefixes: DataFrame) -> DataFrame:
        """Pair sets that share a rank but have different labels, applying the parity filter within the join.

        Sets are joined to a large cluster's summary before its members, which avoids pairs within that cluster.
        The smaller set of a pair needs a longer suffix, which shrinks the lookup side of the join.
        """
        prefixes = save(self._contested(prefixes))
        cluster_key = ["rank", "other_label"]
        smaller = prefixes.filter(
            self.settings.suffices(F.col("rest"), F.col("size"), F.col("size"))
        )
        smaller = smaller.withColumn("other_label", F.col("label"))
        lookup = smaller.select(
            *cluster_key,
            F.struct("set_id", "label", "size", "rest", "parity").alias("other"),
        )
        best_case = F.struct(
            F.min("size").alias("size"), F.max("rest").alias("rest")
        ).alias("other")
        summaries = smaller.groupBy(cluster_key).agg(
            best_case, F.count("*").alias("holders")
        )
        summaries, n_large_clusters = materialize_with_metric(
            save, summaries.filter(F.col("holders") > POOLED_FROM), F.count("*")
        )
        small_clusters = salted_join(
            lookup,
            summaries.select(cluster_key),
            cluster_key,
            "left_anti",
            ["other.set_id"],
        )
        pairs = salted_join(
            prefixes, small_clusters, ["rank"], "inner", ["set_id"]
        ).filter("label != other_label")
        if n_large_clusters:
            matches = salted_join(prefixes, summaries, ["rank"], "inner", ["set_id"])
            matches = save(
                matches.filter("label != other_label AND size >= other.size").filter(
                    self._could_link()
                )
            )
            matches = self._within_reach(
                matches, smaller.select("set_id", "other_label")
            ).drop("other", "holders")
            pairs = pairs.unionByName(
                salted_join(lookup, matches, cluster_key, "inner", ["other.set_id"])
            )
        ordered_pairs = pairs.filter(
            "size > other.size OR size = other.size AND set_id > other.set_id"
        )
        return ordered_pairs.filter(self._could_link()).filter(self._parities_allow())

    def _within_reach(self, matches: DataFrame, members: DataFrame) -> DataFrame:
        """Prune a set's matches with a large cluster if its overlap with the union of the ``members`` is too small.

        The overlap with the union is an upper bound on the overlap with any member. Dissimilar clusters that
        share a passage therefore cost one comparison per set rather than one per pair.
        """
        if matches.isEmpty():
            return matches
        pair_key = ["set_id", "other_label"]

        def explode_ranks(sets: DataFrame) -> DataFrame:
            return sets.join(self._ordered, "set_id").select(
                *pair_key, F.explode("ranks").alias("rank")
            )

        pairs = save(matches.select(pair_key).distinct())
        matched_members = salted_join(
            members,
            pairs.select("other_label").distinct(),
            ["other_label"],
            "left_semi",
            ["set_id"],
        )
        unions = save(
            explode_ranks(matched_members.distinct()).drop("set_id").distinct()
        )
        common_ranks = salted_join(
            explode_ranks(pairs),
            unions,
            ["other_label", "rank"],
            "left_semi",
            ["set_id"],
        )
        bounded = matches.join(
            save(common_ranks.groupBy(pair_key).agg(F.count("*").alias("most"))),
            pair_key,
        )
        return bounded.filter(
            self.settings.suffices(F.col("most"), F.col("size"), F.col("other.size"))
        ).drop("most")

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate pair's overlap across fragments and keep the pairs that meet the threshold."""
        set_columns = ["set_id", "label", "size"]
        other_columns = [
            F.col("other")[name].alias(f"other_{name}") for name in set_columns
        ]
        pairs = save(candidates.select(*set_columns, *other_columns).distinct())
        other_segments = self._segments.toDF(
            "other_set_id", "fragment", "other_segment"
        )
        with_segments = pairs.join(self._segments, "set_id")
        segment_pairs = salted_join(
            with_segments,
            other_segments,
            ["other_set_id", "fragment"],
            "inner",
            ["set_id"],
        )
        partial_overlap = F.size(F.array_intersect("segment", "other_segment"))
        overlaps = segment_pairs.groupBy(*pairs.columns).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return overlaps.filter(
            self.settings.suffices(F.col("overlap"), F.col("size"), F.col("other_size"))
        )

    def links(self) -> DataFrame:
        """Return every similar pair of distinct sets as an edge: labels ``a`` <= ``b`` and their ``similarity``.

        A cluster of n near duplicates has up to n * (n - 1) / 2 edges. ``components`` avoids computing most of them.
        """
        similarity = F.col("overlap") / (
            F.col("size") + F.col("other_size") - F.col("overlap")
        )
        nodes = F.least("label", "other_label").alias("a"), F.greatest(
            "label", "other_label"
        ).alias("b")
        return self._verified(self._cross_candidates(self._prefixes())).select(
            *nodes, similarity.alias("similarity")
        )

    def components(self) -> DataFrame:
        """Return ``sets``, each labelled with the smallest document id in its connected component.

        The first pass checks each set against a few hubs, merging most clusters in linear work. The second pass
        checks all candidate pairs still in different components, so no edge that affects connectivity is missed.
        """
        prefixes = save(self._prefixes())
        hub_merges = self._merges(self._hub_candidates(prefixes))
        cross_merges = self._merges(
            self._cross_candidates(save(_relabel(prefixes, hub_merges)))
        )
        return _relabel(_relabel(self.sets, hub_merges), cross_merges)

    def _merges(self, candidates: DataFrame) -> DataFrame:
        return connected_components(
            self._verified(candidates).selectExpr("label AS a", "other_label AS b")
        )


def _relabel(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = salted_join(
        rows, merges.withColumnRenamed("node", "label"), ["label"], "left", ["set_id"]
    )
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def component_labels(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the key, set ``size`` and component ``label`` of every document with at least one shingle."""
    shingle_join = ShingleJoin(docs, settings)
    return salted_join(
        shingle_join.members,
        shingle_join.components(),
        ["set_id", "size"],
        "inner",
        ["doc_id"],
    )


def group_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in each connected component of similar documents.

    Each document is represented by its set of distinct ``width``-word shingles. Words are split on ASCII
    whitespace and ASCII letters are lowercased. A text with fewer than ``width`` words is a single shingle. Two
    documents are connected if the Jaccard similarity of their sets is greater than or equal to ``threshold``.

    Rows with a null id, null text or no words have no shingles and form their own component. Text is never
    truncated. Duplicate rows get the same result. Rows with the same id but different text are compared
    separately, but components with the same smallest id are merged. Empty input produces empty output, and
    other columns are preserved as described in ``documents``.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": F.coalesce(result["size"], F.lit(0)),
            "component_id": F.coalesce(result["label"], "doc_id"),
        }

    return join_document_results(docs, component_labels(docs, settings), build_columns)
