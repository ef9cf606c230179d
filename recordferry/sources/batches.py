"""Write entities to an external store that accepts small, single-partition batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.functions.keys import KEYS, PARTITION_KEY, ROW_KEY
from recordferry.operators.ordering import number_rows
from recordferry.workspace import checkpoint

BATCH_SIZE = 100

# Called on the executors with a partition key, the batch's number in that partition, and its entities.
BatchWriter = Callable[[str, int, pa.RecordBatch], None]


def build_entity_batches(
    entities: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return one row per batch, with ``entities`` sorted by row key. Large partitions are spread across tasks."""
    numbered_df = number_rows(entities, [ROW_KEY], [PARTITION_KEY], "_position")
    batch_number = F.floor((F.col("_position") - 1) / batch_size).alias("batch_number")
    entity = F.struct(ROW_KEY, *[name for name in entities.columns if name not in KEYS])
    return numbered_df.groupBy(PARTITION_KEY, batch_number).agg(
        F.count("*").cast("int").alias("entity_count"),
        F.min(ROW_KEY).alias("first_row_key"),
        F.max(ROW_KEY).alias("last_row_key"),
        F.sort_array(F.collect_list(entity)).alias("entities"),
    )


def write_batches(
    entities: DataFrame, writer: BatchWriter, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Eagerly pass each batch to ``writer`` and return one summary row per batch. Writer errors fail the job.

    Batching depends only on the keys, so a retried task resends the same batches; the writer should
    upsert to stay idempotent. Reading the result does not trigger the writes again.
    """

    def write_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrow_batch in arrow_batches:
            flat_entities = pa.RecordBatch.from_struct_array(
                arrow_batch["entities"].flatten()
            )
            offset = 0
            metadata = [
                arrow_batch[name].to_pylist()
                for name in (PARTITION_KEY, "batch_number", "entity_count")
            ]
            for partition, number, count in zip(*metadata):
                writer(partition, number, flat_entities.slice(offset, count))
                offset += count
            yield arrow_batch.drop_columns("entities")

    batches = build_entity_batches(entities, batch_size)
    return checkpoint(
        batches.mapInArrow(write_partition, batches.drop("entities").schema)
    )


def dry_run(partition: str, number: int, entities: pa.RecordBatch) -> None:
    """Validate a batch without writing it. Like a table store, reject oversized batches and duplicate keys."""
    keys = entities[ROW_KEY].to_pylist()
    if len(keys) > BATCH_SIZE or len(set(keys)) < len(keys):
        raise ValueError(f"Batch {number} of partition {partition!r} would be refused")
