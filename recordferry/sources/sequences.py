"""Named sequences that generate unique values across tables and runs.

Instead of allocating values row by row, a table reserves one range and assigns its values in parallel. The
reservation ledger has one row per run and column, and is written before any value is used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordferry.functions.columns import row_hash
from recordferry.operators.frames import create_local_dataframe
from recordferry.sources.datasets import Dataset

RANGE_SCHEMA = """
    sequence_name string, run_id string, drawer string, fingerprint string,
    first_value bigint, next_value bigint, step bigint
"""


class SequenceSpec(NamedTuple):
    """A sequence that starts at ``first`` and increments by ``step``."""

    first: int = 1
    step: int = 1

    def past(self, used_value: int | None) -> SequenceSpec:
        """Return this sequence advanced to its first value after ``used_value``."""
        steps = (
            0
            if used_value is None
            else max((used_value - self.first) // self.step + 1, 0)
        )
        return SequenceSpec(self.first + steps * self.step, self.step)

    def value_at(self, position: Column) -> Column:
        """Return the sequence value at a 1-based position."""
        return self.first + (position - 1) * self.step


class Sequences:
    """Sequences persisted at one path. If two jobs reserve concurrently, one fails and can be retried."""

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = Dataset(spark, path)

    def ranges(self) -> DataFrame:
        """Return all reserved ranges with their sequence, requester, run, start value and exclusive end value."""
        return (
            self._ledger.read()
            if self._ledger.exists()
            else create_local_dataframe(self._ledger.spark, [], RANGE_SCHEMA)
        )

    def reserve(
        self,
        name: str,
        run_id: str,
        requester: str,
        df: DataFrame,
        start_spec: SequenceSpec = SequenceSpec(),
    ) -> SequenceSpec:
        """Reserve one value per row of ``df``, starting no earlier than ``start_spec``, and return the range's spec.

        Reservations are idempotent for the same requester, run and rows, regardless of row order. Different
        rows get a new range even under an existing run id, since the previous range may be in use.
        """
        version = self._ledger.current()["number"] if self._ledger.exists() else 0
        row_count, checksum = df.agg(
            F.count("*"), F.sum(row_hash(df).cast("decimal(38,0)"))
        ).first()
        reservation_key = (name, str(run_id), requester, f"{row_count}/{checksum}")
        step = start_spec.step
        ranges = self.ranges()
        matches_key = F.array(*ranges.columns[: len(reservation_key)]) == F.lit(
            list(reservation_key)
        )
        is_in_bounds = (
            (F.col("first_value") >= start_spec.first)
            if step > 0
            else (F.col("first_value") <= start_spec.first)
        )
        high_water_mark = F.max if step > 0 else F.min
        reserved_start, next_value, stored_step = (
            ranges.filter(F.col("sequence_name") == name)
            .agg(
                high_water_mark(
                    F.when(matches_key & is_in_bounds, F.col("first_value"))
                ),
                high_water_mark("next_value"),
                F.first("step"),
            )
            .first()
        )
        if stored_step not in (None, step):
            raise ValueError(
                f"The sequence {name} steps by {stored_step}, but {requester} asks for {step}"
            )
        if reserved_start is not None:
            return SequenceSpec(reserved_start, step)
        spec = (
            start_spec
            if next_value is None
            else SequenceSpec(next_value, step).past(start_spec.first - step)
        )
        # Even with no rows to number, the sequence must advance past values that the table already contains.
        if row_count or spec.first != next_value:
            entry = create_local_dataframe(
                df.sparkSession,
                [(*reservation_key, spec.first, spec.first + row_count * step, step)],
                RANGE_SCHEMA,
            )
            self._ledger.replace(ranges.union(entry).coalesce(1), based_on=version)
        return spec
