"""Read incoming files as streams and process them in micro-batches.

Spark's checkpoint tracks the files in each batch and replays an incomplete batch after a restart.
All jobs in this package write idempotently, so a replay causes no data loss or duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from recordferry.sources import schemas
from recordferry.workspace import temporary_steps

# By default Spark ignores files a week older than the newest one seen, but copied files keep their modification time.
MAX_FILE_AGE = "36500d"


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that discovers files recursively, regardless of their age."""
    limits = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE, **limits
    )


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the input table's declared schema."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(schemas.SCHEMAS_BY_TABLE[table_name])
        .parquet(folder)
    )


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one batch per trigger, for jobs that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` on each micro-batch of ``stream_df``."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with temporary_steps(batch_df.sparkSession):
                batch_handler(batch_df)

        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", str(self.checkpoint)).start()
