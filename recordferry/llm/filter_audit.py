"""Count the documents each filter removes under every filter ordering, using bit-packed counters.

Filters are evaluated once, giving each document a bitmask of the filters it fails. This mask determines the
document's outcome at every step of every ordering. The outcomes are packed as fields of one big integer, so
summing the integers for a group (``part``) updates all counters at once. The sum is then unpacked into its fields.

Spark pre-aggregates document counts by group and mask, so a task only processes a few rows per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.operators.skew import salted_join
from recordferry.workspace import save

# Exact deduplication: a document fails if one with a smaller id, in any group and removed or not, has the same text.
DUPLICATE_FILTER = "later copy"
# Every other filter is a predicate that is true when the text fails.
Filters = Mapping[str, Callable[[Column], Column] | str]

COUNTERS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
    "shapley",
)
COUNTER_DTYPE = np.dtype("<i8")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def is_short(text: Column) -> Column:
    """Check whether the text has fewer than 200 words."""
    return F.size(_words(text)) < 200


def is_repetitive(text: Column) -> Column:
    """Check whether fewer than half of the words are distinct."""
    return 2 * F.size(F.array_distinct(_words(text))).cast("bigint") < F.size(
        _words(text)
    )


def is_shouting(text: Column) -> Column:
    """Check whether more than 3% of the characters are uppercase ASCII letters."""
    return 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") > 3 * F.length(
        text
    ).cast("bigint")


def has_symbols(text: Column) -> Column:
    """Check whether the text contains a symbol that indicates low-quality content."""
    return text.rlike("[#$%&*|]")


STANDARD_FILTERS: Filters = {
    "A": is_short,
    "B": is_repetitive,
    "C": is_shouting,
    "D": has_symbols,
    "E": DUPLICATE_FILTER,
}


class PackedCounters:
    """Packs the ``COUNTERS`` for every step of every filter ordering in ``orders`` into a single integer."""

    def __init__(self, filters: int):
        self.orders = np.array(list(permutations(range(filters))))

    def of_document(self, mask: int, is_good: bool, is_toxic: bool) -> int:
        """Return the packed counters for a single document."""
        fails = mask >> self.orders & 1
        cumulative_fails = fails.cumsum(axis=1)
        removed = fails * (cumulative_fails == 1)
        removal_counts = np.bincount(
            self.orders[removed > 0], minlength=self.orders.shape[1]
        )
        outcomes = [
            cumulative_fails == 0,
            removed,
            fails - removed,
            mask == 1 << self.orders,
        ]
        fields = np.array(
            [
                *outcomes,
                removed * is_good,
                removed * is_toxic,
                removal_counts[self.orders],
            ],
            COUNTER_DTYPE,
        )
        return int.from_bytes(fields.tobytes(), "little")

    def total(self, mask_counts: Iterable[tuple[int, bool, bool, int]]) -> np.ndarray:
        """Sum each counter by ordering and step, given ``(mask, is_good, is_toxic, count)`` tuples."""
        packed = doc_count = 0
        for mask, is_good, is_toxic, count in mask_counts:
            packed += count * self.of_document(mask, is_good, is_toxic)
            doc_count += count
        # A document adds at most len(self.orders) to a field, so within this bound no field overflows into the next.
        if doc_count * len(self.orders) > np.iinfo(COUNTER_DTYPE).max:
            raise OverflowError(
                f"The counters of {doc_count} documents do not fit 64 bits"
            )
        fields = packed.to_bytes(
            len(COUNTERS) * self.orders.size * COUNTER_DTYPE.itemsize, "little"
        )
        return np.frombuffer(fields, COUNTER_DTYPE).reshape(len(COUNTERS), -1)


def failure_masks(
    docs: DataFrame, filters: Filters = STANDARD_FILTERS, part: str = "lang"
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and ``mask``. Bit n of the mask is set if the row fails filter n."""
    text = F.coalesce("text", F.lit(""))
    bits = {name: 1 << index for index, name in enumerate(filters)}
    masks = [
        F.when(rule(text), bits[name]).otherwise(0)
        for name, rule in filters.items()
        if rule != DUPLICATE_FILTER
    ]
    part_col = F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")
    df = docs.select(
        "doc_id",
        part_col,
        sum(masks, F.lit(0)).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    if duplicate_bits := sum(
        bits[name] for name, rule in filters.items() if rule == DUPLICATE_FILTER
    ):
        df = save(df)
        id_ranges = df.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        df = salted_join(
            df,
            save(id_ranges.filter("first < last").drop("last")),
            ["digest"],
            "left",
            ["doc_id"],
        )
        df = save(
            df.withColumn(
                "mask", F.expr(f"mask + IF(doc_id > first, {duplicate_bits}, 0)")
            ).drop("digest", "first")
        )
    return df.select("doc_id", "part", "mask")


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Filters = STANDARD_FILTERS,
    part: str = "lang",
) -> DataFrame:
    """Count the documents each filter removes under every filter ordering.

    Returns one row per ``part``, ``filter_order`` and 1-based ``step``, with these document counts, including zeros:

    - ``kept``: remaining after the step.
    - ``removed``: removed by the step.
    - ``redundant``: fail the step's filter but were already removed.
    - ``unique_fails``: fail only this filter.
    - ``good_lost``, ``toxic_lost``: removed and labelled ``quality`` = 1 or ``toxic`` = 1, respectively.
    - ``shapley``: removed by the filter over all orderings, i.e. its Shapley value times the number of orderings.

    n filters give n! orderings. ``filter_order`` lists the names, comma-separated unless all are single characters.

    A null text or part is treated as an empty string, and a null predicate result passes. Text is never truncated.
    Every row is counted, including duplicates. The duplicate filter ignores rows with a null id and does not treat
    rows with the same id as duplicates of each other. A document is good or toxic if any of its labels says so, and
    neither if it is unlabelled. Other columns are ignored, and empty input produces empty output.
    """
    if not filters:
        raise ValueError("There is no filter to audit")
    counters = PackedCounters(len(filters))
    names = np.array(list(filters))
    separator = "" if all(len(name) == 1 for name in filters) else ","
    flags = F.bool_or(F.col("quality") == 1).alias("is_good"), F.bool_or(
        F.col("toxic") == 1
    ).alias("is_toxic")
    doc_labels = labels.filter("quality = 1 OR toxic = 1").groupBy("doc_id").agg(*flags)
    labelled_masks = salted_join(
        failure_masks(docs, filters, part), doc_labels, ["doc_id"], "left", ["mask"]
    )
    mask_counts = (
        labelled_masks.fillna(False)
        .groupBy("part", "mask", "is_good", "is_toxic")
        .count()
    )

    def audit_group(group: pa.Table) -> pa.Table:
        totals = counters.total(
            zip(
                *[
                    group[name].to_pylist()
                    for name in ("mask", "is_good", "is_toxic", "count")
                ]
            )
        )
        key_columns = {
            "part": group["part"].take(np.zeros(counters.orders.size, int)),
            "filter_order": [
                separator.join(names[order]) for order in counters.orders for _ in order
            ],
            "step": np.tile(
                np.arange(1, len(names) + 1, dtype=np.int32), len(counters.orders)
            ),
        }
        return pa.table(key_columns | dict(zip(COUNTERS, totals)))

    schema = ", ".join(
        [
            "part string, filter_order string, step int",
            *[f"{name} bigint" for name in COUNTERS],
        ]
    )
    return mask_counts.groupBy("part").applyInArrow(audit_group, schema)
