"""Shred queued XML change messages into stage tables as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordferry.functions.keys import entity_keys
from recordferry.plans.records.staging import stage_rows, stage_tables
from recordferry.sources.keyed import KeyedStore
from recordferry.sources.messages import parse_messages
from recordferry.streaming.arrivals import Run
from recordferry.streaming.records import STAGE, StreamedTables
from recordferry.streaming.warehouse import LiveWarehouse
from recordferry.workspace import materialize_with_metric, save

DEAD_LETTERS = "dead_letters"


def shred_messages(
    messages: DataFrame,
    dictionary: DataFrame,
    version: int,
    store: KeyedStore,
    stream_config: Run,
    packed_attribute: str | None = None,
    warehouse: LiveWarehouse | None = None,
) -> StreamingQuery:
    """Upsert each record's latest message into its stage tables. See ``parse_messages`` for the message format.

    Invalid messages are written once each to ``dead_letters``, partitioned by ``fault``. Valid ones are also applied
    to ``warehouse``, if given. Each layer tracks its own progress, so a replay completes a batch interrupted between them.
    """
    tables = StreamedTables(store, STAGE)
    fault = F.col("fault")
    columns = tables.declare(stage_tables(dictionary, version))

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df, failure_count = materialize_with_metric(
            save, parse_messages(batch_df, packed_attribute), F.count(fault)
        )
        if failure_count:
            dead_letters = parsed_df.filter(fault.isNotNull()).select(
                F.col("change_id").alias("message_id"), fault, "body"
            )
            store[DEAD_LETTERS].upsert(
                dead_letters.select(*entity_keys(fault, F.col("message_id")), "*")
            )
        changes = parsed_df.filter(fault.isNull()).drop("fault", "body")
        tables.apply(
            changes, lambda latest_changes: stage_rows(latest_changes, columns)
        )
        if warehouse:
            warehouse.apply(changes)

    return stream_config.start(messages, process_batch)
