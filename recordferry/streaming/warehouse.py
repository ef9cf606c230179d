"""Keep the warehouse in sync between the bulk migration and cutover, using the same conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recordferry.functions.conversions import Conversions
from recordferry.plans.records.feed import exclude_deletes
from recordferry.plans.records.layouts import destinations
from recordferry.plans.records.mapping import route_records
from recordferry.plans.records.tables import converting_tables, typed_rows
from recordferry.plans.records.values import check_conversions
from recordferry.sources.keyed import KeyedStore
from recordferry.streaming.arrivals import Run
from recordferry.streaming.records import StreamedTables


class LiveWarehouse:
    """Incrementally maintained typed ``tables`` that match running ``migrate_records`` on all changes so far.

    A value that fails decoding, conversion or casting is stored as null, and ``failed_values`` lists it until a
    later change corrects or deletes its record. Missing conversions are reported up front, and fail a
    ``strict`` load before it writes anything. Layouts and rules are fixed on the first run. Conversions
    may be added between runs, but apply only to subsequent changes.
    """

    def __init__(
        self,
        store: KeyedStore,
        layouts: DataFrame,
        rules: DataFrame,
        conversions: Conversions,
        strict: bool = False,
    ):
        check_conversions(layouts, rules, conversions, strict)
        self.tables = StreamedTables(store)
        self._places = self.tables.declare(
            destinations(converting_tables(layouts, rules))
        )
        self._conversions = conversions

    def apply(self, changes: DataFrame) -> None:
        """Convert and apply only the changes that are newer than the stored record. Replays are idempotent."""
        self.tables.apply(
            changes,
            lambda latest_changes: typed_rows(
                route_records(exclude_deletes(latest_changes), self._places),
                self._conversions,
            ),
        )

    def follow(self, feed: DataFrame, stream_config: Run) -> StreamingQuery:
        """Start applying a stream of changes."""
        return stream_config.start(feed, self.apply)
