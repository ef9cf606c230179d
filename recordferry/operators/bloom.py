"""A Bloom filter as a column expression, used to filter out non-matching rows before a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key sets a few bits in one 64-bit cell. Each bit position uses six hash bits; the rest select the cell.
KEYS_PER_CELL, BITS_PER_KEY = 4, 4
# Caps the filter sent to each task at 32 MB.
MAX_CELLS = 2**22
CELLS_PER_PAGE = 2**12


def build_bloom_filter(keys: DataFrame, count: int) -> Column:
    """Build a Bloom filter predicate from ``count`` keys, to apply to columns with the same names and types.

    The predicate is never null and has no false negatives. Its false positive rate is below 1%, but rises once
    the filter is capped at ``MAX_CELLS``. Executors build the filter lazily in a scalar subquery when a plan that
    uses the predicate runs.
    """
    num_cells = min(count // KEYS_PER_CELL + 1, MAX_CELLS)
    key_hash = F.xxhash64(*keys.columns)
    cell_index = (F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_cells).cast(
        "int"
    )
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        [F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions],
    )

    def collect_sorted_bits(sort_column: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(sort_column, "bits")))["bits"]

    empty_cells = keys.sparkSession.range(num_cells).selectExpr(
        "int(id) AS cell", "0L AS bits"
    )
    merged = (
        empty_cells.union(keys.select(cell_index, mask))
        .groupBy("cell")
        .agg(F.bit_or("bits").alias("bits"))
    )
    pages = merged.groupBy(F.expr(f"cell DIV {CELLS_PER_PAGE} AS page")).agg(
        collect_sorted_bits("cell").alias("bits")
    )
    bitset = pages.agg(F.flatten(collect_sorted_bits("page"))).scalar()
    return F.get(bitset, cell_index).bitwiseAND(mask).eqNullSafe(mask)
