"""Discover all minimal unique keys of a table from its data.

The search starts from single columns and extends only the column sets that have duplicates, smallest first.
Each pass tests many sets in one aggregation. For each non-unique set, it also fetches a few duplicate row pairs
and records their *agree sets*: all columns on which a pair is equal. No subset of an agree set can be a key, so most
sets are pruned without being tested (Papenbrock and Naumann, "A Hybrid Approach for Efficient Unique Column
Combination Discovery", 2017).

Most remaining sets share a few selective columns, their *core*. A row that is unique on a core is unique on
every superset of it. The few rows that are duplicated on a core are therefore materialized once, and its supersets
are tested on those rows only (the stripped partitions of Huhtala et al., "TANE", 1999).

A large table is first hash-partitioned into buckets by a *pivot*, a column without skewed values. Rows with the same
pivot value share a bucket, so one shuffle resolves any number of sets that contain the pivot. Only the remaining
sets go through the passes above.

Rows are grouped by fingerprint, but the result is exact: a set is accepted only if all its fingerprints are distinct,
and rejected only after comparing actual values. The driver holds column sets, never rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import compress, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from recordferry.functions.columns import comparable_columns
from recordferry.operators.agreements import (
    PAIRS_PER_SET,
    WITNESS_SCHEMA,
    BucketSearch,
    ColumnSet,
    refine_candidates,
)
from recordferry.operators.frames import create_local_dataframe, union_all
from recordferry.operators.skew import salted_join
from recordferry.workspace import materialize_with_metric, save, temporary_steps

# A pass shuffles at most one small record per row and tested set.
SETS_PER_PASS = 32
# The sets in a pass that contain a given column are encoded as a bitmask in one positive long.
MAX_SETS = 63
# A core is worth materializing if at least this many sets share it and it retains at most this fraction of the rows.
SETS_PER_CORE, CORE_SHARE = 3, 0.25
# Approximate sample size for proposing cores; smaller tables skip this step. It never affects the result.
PLANNING_ROWS = 2**16
# Approximate number of hashed values that a task holds for one pivot bucket.
VALUES_PER_BUCKET = 2**22

WHOLE_TABLE: ColumnSet = frozenset()


def _to_hashable(table: DataFrame, name: str) -> Column:
    """Pair nested values with their JSON, which preserves the nulls and element boundaries that Spark's hash ignores."""
    is_nested = isinstance(table.schema[name].dataType, ArrayType | StructType)
    return F.struct(name, F.to_json(name)) if is_nested else F.col(name)


def _hash(rows: DataFrame, column: int, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(column), _to_hashable(rows, f"c{column}"))


def _lists(lists: Iterable[Iterable[int]]) -> Column:
    array_exprs = [f"array({', '.join(map(str, values))})" for values in lists]
    return F.expr(f"array({', '.join(array_exprs)})")


def _fingerprints(
    rows: DataFrame,
    column_sets: Sequence[ColumnSet],
    set_ids: Column,
    seeds: Mapping[str, int],
) -> DataFrame:
    """Return one record per row (``serial``) and column set (``number``), with a named fingerprint column per seed.

    Each value is hashed once per seed, however many sets use it. A set's fingerprint is the XOR of its column hashes.
    """
    columns = sorted(frozenset().union(*column_sets))
    hashes = [
        _hash(rows, column, seed).alias(f"{name}_{column}")
        for name, seed in seeds.items()
        for column in columns
    ]

    def build_mask_expr(column: int) -> str:
        bitmask = sum(
            1 << (MAX_SETS - 1 - set_id)
            for set_id, column_set in enumerate(column_sets)
            if column in column_set
        )
        return f"shiftright(shiftleft(shiftleft({bitmask}L, 1), number), {MAX_SETS})"

    def build_fingerprint_expr(name: str) -> str:
        return (
            " ^ ".join(
                f"({name}_{column} & {build_mask_expr(column)})" for column in columns
            )
            + f" AS {name}"
        )

    hashed_df = rows.select("serial", set_ids.alias("numbers"), *hashes)
    return hashed_df.withColumn("number", F.explode("numbers")).selectExpr(
        "serial", "number", *map(build_fingerprint_expr, seeds)
    )


def _duplicate_fingerprints(
    rows: DataFrame, column_sets: Sequence[ColumnSet]
) -> DataFrame:
    """Return the duplicate fingerprints of each column set (``number``) with their row counts (``members``)."""
    hashed_df = _fingerprints(
        rows, column_sets, _lists([range(len(column_sets))])[0], {"fingerprint": 0}
    )
    return (
        hashed_df.groupBy("number", "fingerprint")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )


class DuplicateCandidates:
    """Materializes the rows duplicated on selected cores. Their total never exceeds the table's row count."""

    def __init__(self, table: DataFrame, size: int, non_null_cols: Sequence[int]):
        self.table = table
        self.size = size
        self.usable = non_null_cols
        self.counts = {WHOLE_TABLE: size}
        self._saved = [({WHOLE_TABLE}, table.withColumn("core", F.lit(0)))]
        self._considered = {WHOLE_TABLE}

    @cached_property
    def _sampled(self) -> dict[int, Row]:
        """Sample statistics per column: the number of equal-valued row ``pairs`` and the top frequency (``most``)."""
        sample_df = self.table.sample(PLANNING_ROWS / self.size, seed=0)
        hashes_df = sample_df.select(
            F.posexplode(F.array(*[F.xxhash64(f"c{column}") for column in self.usable]))
        )
        counts_df = hashes_df.groupBy("pos", "col").count()
        stats_df = counts_df.groupBy("pos").agg(
            F.expr("sum(count * (count - 1)) AS pairs"), F.max("count").alias("most")
        )
        return {self.usable[row.pos]: row for row in stats_df.collect()}

    @cached_property
    def chances(self) -> dict[int, float]:
        """The estimated probability, per column, that two rows have the same value."""
        return {
            column: (1 + self._sampled[column].pairs) / PLANNING_ROWS**2
            for column in self.usable
        }

    @cached_property
    def buckets(self) -> int:
        """The number of buckets to use when partitioning the table by a pivot."""
        parallelism = self.table.sparkSession.sparkContext.defaultParallelism
        return max(self.size * len(self.usable) // VALUES_PER_BUCKET + 1, parallelism)

    @cached_property
    def pivots(self) -> ColumnSet:
        """The columns with no value frequent enough to overflow a bucket."""
        max_frequency = 1 + PLANNING_ROWS / self.buckets
        return frozenset(
            column
            for column, stats in self._sampled.items()
            if stats.most <= max_frequency
        )

    def _proposal(self, candidate: ColumnSet) -> ColumnSet:
        """Propose a core: enough of the most selective columns to leave few duplicates, assuming independence."""
        columns = sorted(sorted(candidate), key=self.chances.get)
        expected_matches = self.size
        for prefix_length, column in enumerate(columns, 1):
            expected_matches *= self.chances[column]
            if expected_matches <= CORE_SHARE:
                return frozenset(columns[:prefix_length])
        return WHOLE_TABLE

    def core_of(self, candidate: ColumnSet) -> ColumnSet:
        """Return the materialized core with the fewest rows among those contained in the candidate."""
        return min(
            (core for core in self.counts if core <= candidate), key=self.counts.get
        )

    def prepare(self, candidates: Iterable[ColumnSet], limit: int) -> None:
        """Count the duplicate rows of up to ``limit`` new shared cores, and materialize the cores that have few."""
        uncovered = [
            columns
            for columns in candidates
            if len(columns) > 1 and not self.core_of(columns)
        ]
        if len(uncovered) < SETS_PER_CORE or self.size <= PLANNING_ROWS:
            return
        proposals = Counter(
            core
            for core in map(self._proposal, uncovered)
            if core not in self._considered
        )
        if not (
            cores := [
                core
                for core, num_sets in proposals.most_common(limit)
                if num_sets >= SETS_PER_CORE
            ]
        ):
            return
        self._considered.update(cores)
        duplicates_df = save(_duplicate_fingerprints(self.table, cores))
        row_counts = Counter(
            dict(duplicates_df.groupBy("number").sum("members").collect())
        )
        core_ids = {}
        for set_id in sorted(range(len(cores)), key=row_counts.__getitem__):
            if row_counts[set_id] <= min(
                CORE_SHARE * self.size, 2 * self.size - sum(self.counts.values())
            ):
                core_ids[set_id], self.counts[cores[set_id]] = (
                    len(self.counts),
                    row_counts[set_id],
                )
        if core_ids:
            hashed_df = _fingerprints(
                self.table, cores, _lists([core_ids])[0], {"fingerprint": 0}
            )
            matched_df = salted_join(
                hashed_df, duplicates_df, ["number", "fingerprint"], "inner", ["serial"]
            )
            core_id = _lists(
                [[core_ids.get(set_id, 0) for set_id in range(len(cores))]]
            )[0][F.col("number")]
            members_df = save(matched_df.select("serial", core_id.alias("core")))
            self._saved.append(
                (
                    {cores[set_id] for set_id in core_ids},
                    save(self.table.join(members_df, "serial")),
                )
            )

    def rows_for(self, trials: Sequence[ColumnSet]) -> DataFrame:
        """Return all rows that could be duplicates on any of these sets, with the relevant set IDs in ``trials``."""
        cores = [self.core_of(trial) for trial in trials]
        set_ids_by_core = _lists(
            [set_id for set_id, trial_core in enumerate(cores) if trial_core == core]
            for core in self.counts
        )
        core_dfs = [
            df for saved_cores, df in self._saved if not saved_cores.isdisjoint(cores)
        ]
        return union_all(
            [
                df.select(
                    *self.table.columns, set_ids_by_core[F.col("core")].alias("trials")
                )
                for df in core_dfs
            ]
        )


def _compute_agree_sets(
    table: DataFrame, pairs_df: DataFrame, non_null_cols: Sequence[int]
) -> list[tuple[int, ColumnSet]]:
    """Return the trial ID and exact agree set of each row pair, given as two serials per ``trial`` and ``pick``."""
    grouped_pairs = table.join(F.broadcast(pairs_df), "serial").groupBy("trial", "pick")
    compared_df = grouped_pairs.agg(
        F.array(
            *[F.min(f"c{column}") == F.max(f"c{column}") for column in non_null_cols]
        ).alias("agrees")
    )
    return [
        (trial_id, frozenset(compress(non_null_cols, equality_mask)))
        for trial_id, _, equality_mask in compared_df.collect()
    ]


def _refine_by_agree_sets(
    candidates: set[ColumnSet],
    agree_sets: Iterable[ColumnSet],
    non_null_cols: Sequence[int],
) -> set[ColumnSet]:
    for agree_set in sorted(set(agree_sets), key=len, reverse=True):
        candidates = refine_candidates(candidates, agree_set, non_null_cols)
    return candidates


def _verified(
    suspects: DuplicateCandidates, witnesses_df: DataFrame
) -> dict[ColumnSet, ColumnSet]:
    """Map each hash-based agree set to the exact agree set of one of its witness row pairs."""
    witnesses = (
        witnesses_df.groupBy("agreement")
        .agg(F.min(F.array("one", "other")).alias("pair"))
        .collect()
    )
    if not witnesses:
        return {}
    pair_rows = [
        (i, 0, row_id) for i, witness in enumerate(witnesses) for row_id in witness.pair
    ]
    pairs_df = create_local_dataframe(
        witnesses_df.sparkSession, pair_rows, "trial int, pick int, serial bigint"
    )
    agree_sets = _compute_agree_sets(suspects.table, pairs_df, suspects.usable)
    return {frozenset(witnesses[i].agreement): agree_set for i, agree_set in agree_sets}


def _find_witnesses_in_samples(
    suspects: DuplicateCandidates, candidates: set[ColumnSet]
) -> DataFrame:
    """Find witness pairs in samples taken by pivot value and by row. Samples can reject a set but never confirm it."""
    table = suspects.table
    num_slices = suspects.size // PLANNING_ROWS + 1
    search = BucketSearch(sorted(suspects.usable, key=suspects.chances.get), candidates)
    sampling_cols = ["serial", *[f"c{pivot}" for pivot in suspects.pivots]]
    sample_ids = F.array(
        *[
            F.when(F.xxhash64(name) % num_slices == 0, i)
            for i, name in enumerate(sampling_cols)
        ]
    )
    hashes = {f"h{column}": _hash(table, column, 0) for column in search.columns}
    sampled_df = (
        table.withColumn("slice", F.explode(sample_ids))
        .filter("slice IS NOT NULL")
        .withColumns(hashes)
    )
    groups = sampled_df.select("slice", "serial", *hashes).groupBy("slice")
    return groups.applyInArrow(
        lambda rows: search.in_table(rows.drop_columns("slice")), WITNESS_SCHEMA
    )


def _find_witnesses_in_buckets(
    table: DataFrame, search: BucketSearch, buckets: int, seed: int
) -> DataFrame:
    """Find witness pairs in all rows, partitioned by the first search column. Hash variable-length values pre-shuffle."""
    names = {column: f"c{column}" for column in search.columns}
    variable_length_hashes = {
        name: _hash(table, column, seed)
        for column, name in names.items()
        if isinstance(
            table.schema[name].dataType,
            StringType | BinaryType | ArrayType | StructType,
        )
    }
    partitioned_df = table.withColumns(variable_length_hashes).repartition(
        buckets, names[search.columns[0]]
    )
    hashes = [
        _hash(partitioned_df, column, seed).alias(name)
        for column, name in names.items()
    ]
    return partitioned_df.select("serial", *hashes).mapInArrow(
        lambda batches: search.in_batches(batches), WITNESS_SCHEMA
    )


def _verify_pivots(
    suspects: DuplicateCandidates,
    candidates: set[ColumnSet],
    verified_pivots: ColumnSet,
) -> tuple[set[ColumnSet], ColumnSet]:
    """Return the remaining candidates and the verified pivots. Any candidate containing a verified pivot is a key."""
    table = suspects.table
    non_null_cols = suspects.usable
    pivots = suspects.pivots
    buckets = suspects.buckets
    columns = sorted(non_null_cols, key=suspects.chances.get)
    for seed in count(1):
        unverified = [
            candidate for candidate in candidates if not candidate & verified_pivots
        ]
        pivot_counts = Counter(
            pivot for candidate in unverified for pivot in candidate & pivots
        )
        if not (
            eligible_pivots := [
                column for column in columns if pivot_counts[column] >= SETS_PER_CORE
            ]
        ):
            return candidates, verified_pivots
        # Sets with only one pivot get the highest weight, since that pivot will be needed anyway.
        pivot = max(
            eligible_pivots,
            key=lambda col: sum(
                len(candidate & pivots) ** -4
                for candidate in unverified
                if col in candidate
            ),
        )
        other_cols = [
            column
            for column in columns
            if column != pivot and column not in verified_pivots
        ]
        search = BucketSearch(
            [pivot, *other_cols],
            refine_candidates(set(unverified), frozenset(other_cols), [pivot]),
        )
        agree_sets = _verified(
            suspects, _find_witnesses_in_buckets(table, search, buckets, seed)
        )
        candidates = _refine_by_agree_sets(
            candidates, agree_sets.values(), non_null_cols
        )
        if all(hash_based <= exact for hash_based, exact in agree_sets.items()):
            verified_pivots |= {pivot}


def _test(
    suspects: DuplicateCandidates, trials: Sequence[ColumnSet], seed: int
) -> tuple[set[ColumnSet], set[ColumnSet]]:
    """Return the ``trials`` that are unique keys, and the agree sets of a few duplicate row pairs for the rest."""
    table = suspects.rows_for(trials)
    non_null_cols = suspects.usable
    hash_seeds = {f"half_{i}": 2 * seed + i for i in (0, 1)}
    hashed_df = _fingerprints(
        table, trials, F.col("trials"), hash_seeds
    ).withColumnRenamed("number", "trial")
    grouped_df = hashed_df.groupBy("trial", *hash_seeds).agg(
        F.min("serial").alias("one"), F.max("serial").alias("other")
    )
    pair_number = F.row_number().over(Window.partitionBy("trial").orderBy("half_0"))
    sampled_df = (
        grouped_df.filter("one != other")
        .withColumn("pick", pair_number)
        .filter(F.col("pick") <= PAIRS_PER_SET)
    )
    pairs_df = sampled_df.select(
        "trial", "pick", F.explode(F.array("one", "other")).alias("serial")
    )
    agree_sets = _compute_agree_sets(table, pairs_df, non_null_cols)
    return set(trials) - {trials[trial_id] for trial_id, _ in agree_sets}, {
        agree_set for _, agree_set in agree_sets
    }


def minimal_keys(
    rows: DataFrame, sets_per_pass: int = SETS_PER_PASS
) -> list[tuple[str, ...]]:
    """Return all minimal unique combinations of non-null columns, sorted by size and then by column position.

    Fully duplicated rows count once. Values are compared exactly, except that NaN equals NaN and
    -0.0 equals 0.0. An empty table has no keys.
    """
    if not 1 <= sets_per_pass <= MAX_SETS:
        raise ValueError(f"A pass tests between 1 and {MAX_SETS} sets")
    comparable_cols = [
        col.alias(f"c{i}")
        for i, col in enumerate(comparable_columns(rows, rows.columns))
    ]
    distinct_df = rows.select(comparable_cols).distinct()
    counts = F.array(F.count("*"), *map(F.count, distinct_df.columns))
    with temporary_steps(rows.sparkSession):
        table, (row_count, *non_null_counts) = materialize_with_metric(
            save,
            distinct_df.withColumn("serial", F.monotonically_increasing_id()),
            counts,
        )
        non_null_cols = [
            column
            for column, non_null_count in enumerate(non_null_counts)
            if non_null_count == row_count > 0
        ]
        candidates, keys = {frozenset([column]) for column in non_null_cols}, set()
        duplicates, verified_pivots = (
            DuplicateCandidates(table, row_count, non_null_cols),
            frozenset(),
        )
        if is_large := bool(non_null_cols) and row_count > PLANNING_ROWS:
            candidates = _refine_by_agree_sets(
                candidates,
                _verified(
                    duplicates, _find_witnesses_in_samples(duplicates, candidates)
                ).values(),
                non_null_cols,
            )
        for seed in count():
            if is_large:
                candidates, verified_pivots = _verify_pivots(
                    duplicates, candidates, verified_pivots
                )
            keys |= {
                candidate for candidate in candidates if candidate & verified_pivots
            }
            if not (untested := sorted(candidates - keys, key=_candidate_sort_key)):
                break
            duplicates.prepare(untested, sets_per_pass)
            new_keys, agree_sets = _test(duplicates, untested[:sets_per_pass], seed)
            keys |= new_keys
            candidates = _refine_by_agree_sets(candidates, agree_sets, non_null_cols)
    return [
        tuple(rows.columns[column] for column in sorted(key))
        for key in sorted(keys, key=_candidate_sort_key)
    ]


def _candidate_sort_key(columns: ColumnSet) -> tuple[int, list[int]]:
    return len(columns), sorted(columns)
